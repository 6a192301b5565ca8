"""Column expressions: text decoding, time rendering, cell codecs, tokens."""
