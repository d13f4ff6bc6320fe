"""Column expressions for dates, money, order validation and JSON lines, plus SQL quoting."""
