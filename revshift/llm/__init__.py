"""Operators that prepare text, vectors and urls as training data for language models."""
