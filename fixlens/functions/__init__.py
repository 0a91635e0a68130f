"""Column expressions: pure functions from Columns to Columns, built only from
``pyspark.sql.functions`` so that they stay inside whole-stage code generation."""
