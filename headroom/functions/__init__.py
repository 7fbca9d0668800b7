"""Native Spark column expressions for row-level logic. No Python runs on the executors."""
