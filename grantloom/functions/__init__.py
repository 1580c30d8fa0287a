"""Column expressions for text, numbers, dates and code lookups. All of them run in the JVM."""
