"""Named queries. Each takes ``(spark, data_dir)``, reads tables from ``data_dir`` and returns a DataFrame.

A query that wraps a job writes the job's output to a scratch directory. To persist the output,
call the job directly or use the CLI.

Where a query can be expressed in SQL, an adjacent ``.sql`` file of the same name provides a simple
reference implementation, not optimised for scale. Tests compare each query against its reference.
"""
