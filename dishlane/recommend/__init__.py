"""Vendor recommenders and their evaluation."""
