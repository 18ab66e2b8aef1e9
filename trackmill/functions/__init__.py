"""Column expressions for text, URIs, timestamps, tracks, JSON and serialized payloads."""
