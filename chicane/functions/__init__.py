"""Column expression helpers. Each takes column names or nested field paths."""
