"""Write, read, merge, compact and audit the raw JSON Lines lake and its derived tables."""
