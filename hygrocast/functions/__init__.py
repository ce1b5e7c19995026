"""Column expressions: psychrometrics, event parsing and time helpers."""
