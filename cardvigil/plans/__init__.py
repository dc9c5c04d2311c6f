"""Warehouse jobs: setup, the daily load, the daily report, and backfills of loads and reports."""
