"""Column expressions for text, timestamps, keys and type conversion. All run in the JVM."""
