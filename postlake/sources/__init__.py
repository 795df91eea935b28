"""Fetch search results from Reddit, Bluesky, X and plugins, and parse the raw captures into the common post schema."""
