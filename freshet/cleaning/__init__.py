"""Cleaning and feature engineering for incident, environment and weather data."""
