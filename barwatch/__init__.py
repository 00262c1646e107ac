"""barwatch: finding unusual behaviour in market time series with Spark.

The library builds price bars from raw trades, derives rolling features per
instrument, aggregates live ticks in watermarked event-time windows, fits and
applies a distributed Isolation Forest, and produces scored tables, run
reports and dashboard-ready summaries. Every operator is a DataFrame (or
streaming DataFrame) transformation; the ``plans`` package wires them into
the jobs a data team runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
