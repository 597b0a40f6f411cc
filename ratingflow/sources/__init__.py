"""Readers and writers for input tables, CSV files, the rating log, saved models and scratch space."""
