SELECT * FROM gold_quality
