"""Predefined queries over the tables declared in ``rankroute.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or text
take a third argument, ``out``, the output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain the equivalent DuckDB reference SQL.
"""
