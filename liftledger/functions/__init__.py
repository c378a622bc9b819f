"""Column expressions shared across jobs. All of them run natively in the JVM."""
