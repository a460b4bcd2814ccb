"""Utilities for reading sources, publishing outputs and materializing intermediate results on shared storage."""
