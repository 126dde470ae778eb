"""Entry points for every job and report, as functions of ``(spark, data_dir)``.

Jobs that write accept an ``output`` location, which defaults to a new folder under
``spark.checkpoint.dir``. Each ``*_SQL`` constant is an unoptimized DuckDB reference query for the
function above it, over the same tables; the tests compare their results.
"""
