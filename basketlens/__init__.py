"""Customer segmentation and lifetime value on Spark.

The library turns a table of retail invoice lines into one row per customer:
recency / frequency / monetary (RFM) scores and named segments, and BG/NBD plus
Gamma-Gamma forecasts of purchases, spend and discounted lifetime value. Every
step is a ``DataFrame -> DataFrame`` function, so the same code runs on a laptop
and on a cluster.
"""

from basketlens.schema import LINE_COLUMNS, SOURCE_COLUMNS

__all__ = ["LINE_COLUMNS", "SOURCE_COLUMNS"]
