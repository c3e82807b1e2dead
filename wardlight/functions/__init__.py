"""Column expressions for row-level transformations, all evaluated in the JVM."""
