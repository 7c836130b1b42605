"""Operators for preparing language-model training data: cleaning, scoring, mixing and sharding documents."""
