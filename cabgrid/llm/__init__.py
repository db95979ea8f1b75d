"""Operators for preparing language-model training data, each on whole Spark tables."""
