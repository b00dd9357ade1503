"""Column expressions for paths, timestamps, strict JSON, events and pictures."""
