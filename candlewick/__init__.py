"""candlewick: futures market monitoring as Spark DataFrame jobs.

The library turns landed exchange responses into typed candle and snapshot
tables, finds symbols whose newest candle trades unusually heavy volume,
ranks symbols and contracts into leaderboards, renders the results as
fixed-width text reports and delivers them to an outbox table, in batch or
continuously with Structured Streaming.

Subpackages:

- ``sources``: reading the stored tables and decoding landed JSON responses.
- ``operators``: DataFrame -> DataFrame building blocks (filters, joins,
  aggregates, top-k).
- ``functions``: column expressions (time conversion, units, exact
  printf-style number formatting, integer power, keyed random numbers).
- ``plans``: the reports, their text rendering, backtests and the runnable
  jobs that read a folder of tables.
- ``streaming``: the recurring jobs as Structured Streaming queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
