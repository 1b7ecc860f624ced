"""Column expressions: datetimes, numbers and delimited text, all evaluated in the JVM."""
