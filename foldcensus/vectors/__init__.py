"""Cosine similarity join between two tables of domain embeddings."""
