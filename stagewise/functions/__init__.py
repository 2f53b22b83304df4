"""Column expressions: exact rounding, timezone-independent timestamp arithmetic, SLA rules and string formatting."""
