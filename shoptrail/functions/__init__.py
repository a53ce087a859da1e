"""Column expressions for parsing timestamps, amounts, JSON and traffic sources from events."""
