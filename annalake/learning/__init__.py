"""Models trained on the feeds with Spark ML."""
