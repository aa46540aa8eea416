"""Column expressions shared by the operators: text parsing, payload lookups, status codes, ids."""
