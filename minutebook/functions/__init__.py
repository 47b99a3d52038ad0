"""Column expressions: time arithmetic, strict JSON parsing, the event wire format and consumer lag."""
