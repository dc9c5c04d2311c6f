"""Fraud detection: the five rules of the daily report, and the investigations built on them."""
