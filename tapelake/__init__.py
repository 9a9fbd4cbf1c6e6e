"""tapelake: trade-tape analytics on Spark DataFrames and Structured Streaming.

The package turns historical trade files into per-symbol and per-month views,
normalises live trade messages into an expiring store of recent items, and
compares the two to report liquidity health, pair stress, a live ticker and
probe statistics.  Every operator is a ``DataFrame -> DataFrame`` function; the
``plans`` package wires operators to tables in a folder, and ``streaming``
runs the live parts as checkpointed streaming queries.
"""

__version__ = "0.1.0"
