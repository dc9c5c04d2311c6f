"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

The operators share these conventions:

- They preserve all input rows and columns and append their output columns. An input column with
  the same name as an output column is overwritten; no other column names are reserved.
- Null text is treated as an empty string.
- A document is identified by its id and text. Rows that match on both are the same document and
  all receive its result. Ids may be null or duplicated; null ids always sort last.
"""
