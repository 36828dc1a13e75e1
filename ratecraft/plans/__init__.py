"""Built-in queries: functions of ``(spark, data_dir)`` over the tables in ``sources.tables``.

Queries that persist tables or reports write to a new folder under ``spark.checkpoint.dir``;
call the underlying job to choose the paths. Where a query can be expressed in plain SQL, an
adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
