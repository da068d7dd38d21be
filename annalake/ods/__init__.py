"""The operational data store (ODS): yearly batches with flagged duplicates, and the master data history."""
