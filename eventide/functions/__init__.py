"""Column expressions. Every function here returns a ``Column`` built from Spark built-ins."""
