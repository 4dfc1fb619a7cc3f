"""Column expressions: keys, casts, time arithmetic, names and message codecs."""
