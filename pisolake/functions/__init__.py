"""Column expressions that run in the JVM and return null instead of failing on invalid input."""
