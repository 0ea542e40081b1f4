"""Column expressions shared by the operators: strict JSON parsing and exact decimal arithmetic."""
