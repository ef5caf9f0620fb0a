"""Column expressions used to build the operators."""
