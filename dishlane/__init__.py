"""Profiling, feature building and vendor recommendation for a food-delivery marketplace, on Spark."""

__version__ = "0.1.0"
