"""Cleaning and feature engineering for customers, locations, orders and vendors."""
