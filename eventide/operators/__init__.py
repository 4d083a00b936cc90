"""DataFrame -> DataFrame operators: decoding, records, watermarks, windows, words."""
