"""Column expressions and DataFrame helpers. All of them run inside the JVM."""
