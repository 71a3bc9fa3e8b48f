"""Trained models that replace or complement the co-occurrence score. Models are saved as plain Parquet tables."""
