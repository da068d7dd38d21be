"""A historised subscriber data warehouse on Spark: source feeds, operational data store, data vault and data mart."""

__version__ = "0.1.0"
