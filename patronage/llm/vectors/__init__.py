"""Exact top-k search and near-duplicate detection for embeddings."""
