"""Analytics on the fact and history tables to support fraud investigations."""
