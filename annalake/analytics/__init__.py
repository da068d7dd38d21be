"""Reports and derived tables built on the source feeds and their history tables."""
