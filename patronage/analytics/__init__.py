"""Reports built on typed transactions and scored customers."""
