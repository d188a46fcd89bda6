"""Column expressions and code lists shared by the operators."""
