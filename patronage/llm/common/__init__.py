"""Shared operator utilities for Arrow batches, ragged arrays, words, sampling and connected components."""
