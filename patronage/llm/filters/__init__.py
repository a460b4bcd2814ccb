"""Filters that exclude documents from a corpus based on toxicity and license terms."""
