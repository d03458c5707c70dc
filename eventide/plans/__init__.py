"""The named analyses: each a DataFrame function plus a ``*_query(spark, data_dir)``
entry that reads the raw feeds, with DuckDB SQL stating its result where SQL can."""
