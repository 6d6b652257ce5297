"""Data quality checks, metrics and cleaning for incoming data and the stored star schema."""
