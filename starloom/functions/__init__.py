"""Column expressions: exact money arithmetic, calendar attributes and business labels."""
