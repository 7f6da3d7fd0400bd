"""Domain-independent DataFrame operators: merges, joins, running totals and graph algorithms."""
