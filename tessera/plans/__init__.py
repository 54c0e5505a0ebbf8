"""End-to-end jobs over table locations.

Each public function takes ``(spark, root)``, where ``root`` is a folder
holding the service's tables as ``{name}.parquet``, and returns a DataFrame.
Where a job's answer can also be stated in SQL, the SQL sits beside it as a
module constant so tests can run it on DuckDB over the same tables.
"""
