"""Column expressions shared by the jobs.  All compile to JVM expressions."""
