"""Column expressions and date helpers shared by the operators."""
