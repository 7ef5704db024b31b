"""Column expressions: seeded hashing, RFC 4180 fields, name and client keys."""
