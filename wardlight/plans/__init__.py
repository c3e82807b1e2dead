"""Named queries over a folder of Parquet tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new work folder (see ``wardlight.session.new_work_folder``); call the
functions in ``wardlight.jobs`` directly to choose the output path. Each ``*_sql`` module holds DuckDB
reference SQL for the corresponding queries, which the tests use to verify their results.
"""
