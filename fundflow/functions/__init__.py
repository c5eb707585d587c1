"""Column expressions shared by the analyses; all are built-in Spark functions."""
