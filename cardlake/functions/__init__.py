"""Column expressions for card documents, payloads and time."""
