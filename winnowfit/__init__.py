"""Feature selection and regression benchmarks for wide numeric tables, on Apache Spark."""
