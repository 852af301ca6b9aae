"""Column-level building blocks: CSV text parsing, type rules, names, joins."""
