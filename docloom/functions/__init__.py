"""Column expressions for JSON strings, typed documents, text, timestamps and vectors."""
