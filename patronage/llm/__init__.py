"""Operators that turn raw pages and texts into training data for language models. See README.md in this folder."""
