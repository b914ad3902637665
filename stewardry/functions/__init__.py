"""Column expressions: cleaning, scoring, exact rounding and calendar arithmetic."""
