"""Spark jobs that turn raw recipe reviews into ranked, personalised recommendations."""

__version__ = "0.1.0"
