"""Statistical models of scrap, defects and output, fitted with Spark jobs."""
