"""Operators that prepare large text, page and embedding tables for model training."""
