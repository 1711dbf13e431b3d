"""Table schemas, loaders, payload decoding and publishing, curated tables and state."""
