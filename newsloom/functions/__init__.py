"""Column expressions for text, timestamps, URLs, bylines and HTML. All of them run inside the JVM."""
