"""Built-in queries. Each takes a Spark session and an input directory (see ``Inputs``) and returns a DataFrame.

Queries that write data store it under ``output``, which defaults to a new directory in ``spark.checkpoint.dir``.
Reusing the same ``output`` resumes the previous run.
"""
