"""A trading-card data warehouse on Spark: catalog ingestion, collections, accounts and analytics."""

__version__ = "0.1.0"
