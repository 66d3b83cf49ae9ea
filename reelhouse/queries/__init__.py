"""Entry points for running every job and report against a directory of input tables.

A query is a function that takes a Spark session and that directory. Queries that write data use a
new directory under ``spark.checkpoint.dir`` and return the output read back from it.

The ``sql`` directory contains reference implementations of the queries in plain DuckDB SQL, and
the tests compare the results of the two.
"""
