"""Column expressions shared by the operators: JSON coercion, dates and zones."""
