"""Batch jobs that build and maintain the bronze, silver, gold and warehouse layers."""
