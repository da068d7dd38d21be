"""Data sources and sinks: raw feeds and warehouse tables."""
