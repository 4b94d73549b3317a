"""Column expressions used by the operators; all run inside Spark's JVM."""
