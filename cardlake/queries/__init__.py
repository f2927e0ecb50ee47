"""Every job and report, exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` follows the layout described in ``cardlake.queries.dataset`` and is read-only: each
job runs on a copy of the warehouse, then reads back and returns its output. Each function is
therefore a dry run of the job on real data.

Each module has a companion ``*_sql`` module with equivalent DuckDB reference queries. The tests
compare their results.
"""
