"""Streaming jobs that update results incrementally while a search is still running.

No job uses a watermark, because late rows must always be counted. Each micro-batch is written as
one labelled commit, so a batch replayed after a restart takes effect exactly once.
"""
