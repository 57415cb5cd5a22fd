"""Column expressions: prices and metric aggregates."""
