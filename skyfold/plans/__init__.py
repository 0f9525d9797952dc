"""Jobs: read the named input tables of a folder, run operators, return or write results.

Each public ``run_*`` function takes ``(spark, base_dir)`` where ``base_dir``
holds the input tables as ``<name>.parquet``.
"""
