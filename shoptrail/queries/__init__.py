"""Predefined queries over a directory of input tables, each called as ``query(spark, data_dir)``.

A query selects its input tables and parameters and delegates to the operators, models and jobs.
Queries that write data use a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in plain SQL, the equivalent statement is in ``sql/`` under the query's name.
"""
