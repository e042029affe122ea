"""Column expressions for text, time, JSON and engagement, using only built-in Spark functions."""
