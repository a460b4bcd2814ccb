"""Persistent tables maintained across runs."""
