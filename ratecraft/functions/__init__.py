"""Column expressions. All but the linear solver run inside the JVM."""
