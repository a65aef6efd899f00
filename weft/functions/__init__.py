"""Column expressions: numbers from text, keys, tokens, array elements, flags, seeded draws and dates."""
