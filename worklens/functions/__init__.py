"""Column-expression helpers: every helper returns a JVM-side ``Column`` (no Python UDFs)."""
