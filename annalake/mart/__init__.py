"""The star schema: measures, the yearly fact table and its dimensions."""
