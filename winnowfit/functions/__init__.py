"""Column expressions shared by the operators and jobs; all of them run in the JVM."""
