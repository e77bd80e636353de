"""Graph algorithms on edge DataFrames.

All follow the same pattern: each task processes a bounded block of the graph in memory, Spark
exchanges data between blocks, and every iteration is checkpointed to shared storage. This scales to
graphs of any size; smaller graphs simply have fewer blocks and need fewer iterations.
"""
