"""Entry points for all jobs and reports: functions that take (spark, data_dir) and return a DataFrame.

A data directory contains Parquet tables such as `ratings` and `movies`; see the README for the full list. Queries
write to scratch space unless they accept a `state_path` and one is provided.

Each module has a companion `NAME_sql.py` with reference queries in DuckDB SQL, and the tests compare the results.
"""
