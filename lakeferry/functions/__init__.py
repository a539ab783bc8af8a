"""Column functions: JSON payload tests, calendar helpers, warehouse type rules."""
