"""Column expressions used by the jobs; all are JVM-side built-ins."""
