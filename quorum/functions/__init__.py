"""Column expressions: code dictionaries, normalisation, dates, rounding and display text."""
