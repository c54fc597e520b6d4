"""Catalog tables, incremental merges and scratch space on shared storage."""
