"""Column expressions: schemas, JSON decoding, tag profiles, text, time and payloads."""
