"""Column expressions for time, JSON, geography and rounding. All run in the JVM, without Python UDFs."""
