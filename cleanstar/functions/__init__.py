"""Column expressions with Python string semantics for text cleaning."""
