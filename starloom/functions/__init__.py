"""Column expressions for date parsing, exact money arithmetic, prefixed ids and checked casts."""
