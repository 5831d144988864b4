"""Column-expression helpers shared by the operators (all Spark built-ins)."""
