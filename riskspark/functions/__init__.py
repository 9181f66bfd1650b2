"""Column expressions: scorecard scoring, decisions, classification."""
