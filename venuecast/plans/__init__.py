"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. Each query module has a matching
`*_sql` module with equivalent DuckDB SQL, and the tests check that both produce the same results.
`registry.QUERIES` lists all queries by name.
"""
