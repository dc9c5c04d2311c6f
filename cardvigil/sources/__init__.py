"""Readers for the six sources: three file feeds and three of the bank's operational tables."""
