"""Predefined reports and jobs over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To persist state
across runs, call the job in ``shelfcast.plans`` or ``shelfcast.streaming`` with a location.

Each module has a companion ``*_sql`` module with reference implementations in DuckDB SQL,
written for clarity rather than scale. The tests compare the results of the two.
"""
