"""Metrics for the dashboard's charts, cards and tables."""
