"""Market-data analytics on Spark: ingest, validate, aggregate, store and analyse one-minute bars and ticks.

Operators are plain ``DataFrame -> DataFrame`` functions (``marketlake.operators``), jobs that read
tables and write results live in ``marketlake.plans``, streaming queries in ``marketlake.streaming``.
"""

__version__ = "0.1.0"
