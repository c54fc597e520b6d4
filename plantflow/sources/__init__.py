"""Raw data sources: file extracts, relational databases and terminal exports."""
