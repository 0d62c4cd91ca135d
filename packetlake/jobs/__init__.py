"""Runnable jobs over a folder of landed tables.

Each job takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``), plus optional parameters, and returns a
lazy DataFrame.  Jobs whose work includes writing (keyed tables, rejects,
stream progress) write below the session's shared checkpoint folder.
"""
