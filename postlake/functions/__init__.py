"""Column expressions for text, timestamps, JSON values and rendering. All of them run in the JVM."""
