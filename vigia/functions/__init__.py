"""Row-level rules as Spark column expressions, using built-in functions so they run in the JVM."""
