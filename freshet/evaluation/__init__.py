"""Classifier evaluation metrics and comparison of stored results."""
