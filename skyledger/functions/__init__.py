"""Column expressions that use only built-in Spark SQL functions and run inside the JVM."""
