"""Column expressions for parsing and cleaning values that the feeds deliver as strings."""
