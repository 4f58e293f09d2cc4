"""Grocery-order and market-basket analytics on Spark.

The library is a set of DataFrame -> DataFrame operators (``basketry.operators``),
table sources and sinks (``basketry.sources``), column helpers
(``basketry.functions``), streaming jobs (``basketry.streaming``) and ready-made
jobs that read a folder of tables (``basketry.plans``).
"""

__version__ = "0.1.0"
