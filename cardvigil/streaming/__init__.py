"""Structured Streaming implementations of the warehouse jobs.

Transactions can arrive days late and none may be dropped, so no watermark could bound a state
store. State is kept in Parquet tables instead, and each micro-batch updates only affected rows.
"""
