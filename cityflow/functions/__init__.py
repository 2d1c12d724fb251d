"""Column-level functions: every one is a built-in Spark expression tree."""
