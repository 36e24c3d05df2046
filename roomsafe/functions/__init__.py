"""Column expressions and small derived tables shared by the operators."""
