"""Column expressions. All use built-in Spark functions, so they support code generation."""
