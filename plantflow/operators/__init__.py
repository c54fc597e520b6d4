"""Domain-agnostic DataFrame operators: joins, validation, ordering and time series."""
