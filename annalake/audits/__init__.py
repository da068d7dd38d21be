"""Data quality checks that reconcile row counts and amounts between the source feeds and the fact table."""
