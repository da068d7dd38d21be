"""Loads that reproduce the defects of a hand-written legacy SQL warehouse, for migration reconciliation."""
