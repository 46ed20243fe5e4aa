"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in ``schemas.INPUT_TABLE_SCHEMAS`` as ``<name>.parquet``. Queries
that write output use a new scratch store in the shared folder. To choose the location and
settings, call the underlying job in ``plans`` or ``streaming`` directly.

A ``.sql`` file with the same name as a query is its reference implementation in plain DuckDB
SQL. Where one exists, the tests compare the two results.
"""
