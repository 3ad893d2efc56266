"""Batch jobs that compose operators into pipelines from the source tables to a result.

Every job is a function that takes a Spark session and a source (a directory of Parquet tables, or any
:class:`~shelfrank.sources.Source`) and returns a DataFrame. All jobs accept ``settings``. Jobs that write output
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Most modules have a companion ``*_sql`` module that computes the same results, for the default settings, in plain
DuckDB SQL. It is the readable reference implementation that the distributed plans are tested against.
"""
