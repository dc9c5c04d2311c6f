"""Data quality checks for stored and pending data, since the tables enforce no constraints."""
