"""Column expressions for dates, type mapping, value conversion, and JSON and DDL parsing."""
