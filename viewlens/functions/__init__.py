"""Column expressions that use Spark's built-in functions and run inside the JVM."""
