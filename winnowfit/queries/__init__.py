"""Predefined queries over a directory of the service's tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with its declared schema. Queries that
write output use a new directory under ``spark.winnowfit.outputDir``, falling back to the shared
checkpoint directory. A ``.sql`` file of the same name contains the equivalent DuckDB query.
"""
