"""The data vault: hubs, satellites and links."""
