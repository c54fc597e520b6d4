"""Data quality monitoring reports for rule violations, keys, volumes and totals."""
