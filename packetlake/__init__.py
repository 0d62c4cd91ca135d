"""packetlake: ingestion and daily reporting for a multi-tenant red-packet game, on Spark.

Subpackages:

- ``sources``: landed tables, keyed versions, messages, binlog envelopes,
  extraction slices and writers.
- ``operators``: segments, ledger, recharge and game operators, checks.
- ``functions``: column transforms (keys, text, calendar, IP location).
- ``plans``: the daily report.
- ``streaming``: Structured Streaming ingestion.
- ``jobs``: runnable jobs over a folder of landed tables.
"""
