"""Column expressions for vectors, losses and random sampling. All of them run inside the JVM."""
