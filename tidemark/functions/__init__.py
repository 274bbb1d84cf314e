"""Column functions: envelope parsing and encoding, time conversions, record text."""
