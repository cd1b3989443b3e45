"""Operators for preparing language-model training data: duplicates, archives, mixing, models."""
