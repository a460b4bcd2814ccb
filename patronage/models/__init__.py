"""Models trained on recency, frequency and monetary value (RFM)."""
