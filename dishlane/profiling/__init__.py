"""Profiling reports for the raw inputs: structure, distributions and key integrity."""
