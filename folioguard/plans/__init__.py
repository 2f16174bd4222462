"""Named queries. Each takes ``(spark, folder)``, reads its tables from that folder and returns a DataFrame.

There is one package per area. Its ``queries`` module defines the functions, and the adjacent ``.sql`` files
are independent DuckDB implementations of the same queries. Queries that write tables use a new scratch
schema and never modify the input folder.
"""
