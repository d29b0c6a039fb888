"""Statistical models, fitted with Spark aggregates or MLlib."""
