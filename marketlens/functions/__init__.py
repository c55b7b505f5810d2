"""Column-level helpers: pure ``Column -> Column`` expressions that stay in the JVM."""
