"""Column expressions. All of them are built-in Spark functions, so they run
inside whole-stage code generation with no Python worker involved."""
