"""Column expressions: schemas, JSON decoding, time parsing, hashing, geometry, text."""
