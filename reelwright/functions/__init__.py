"""Column expressions. All of them run natively in the JVM, with no Python UDFs."""
