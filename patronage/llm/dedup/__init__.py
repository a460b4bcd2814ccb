"""Text deduplication: near-duplicate documents and substrings duplicated across documents."""
