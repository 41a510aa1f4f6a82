"""Column expressions: everything here runs inside the JVM, per row."""
