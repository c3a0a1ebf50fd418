"""Column expressions: exact rounding, calendar attributes and text conversions."""
