"""Operators that prepare web documents as training data for language models."""
