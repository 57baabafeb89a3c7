"""Column expressions: validation rules, measures and formats."""
