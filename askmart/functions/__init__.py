"""Column expressions shared by every layer; all of them run inside the JVM."""
