"""Column expressions: payload decoding, text, time and output formats."""
