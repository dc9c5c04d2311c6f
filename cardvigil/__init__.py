"""Spark jobs for a bank's daily warehouse load and card fraud reporting."""

__version__ = "0.1.0"
