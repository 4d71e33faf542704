"""Column -> Column helpers: symbols, times, derived metrics, display text and JSON coercion."""
