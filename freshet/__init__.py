"""Flood-hazard analytics on Spark: cleaning, a star schema, reports, models and early warnings."""

__version__ = "0.1.0"
