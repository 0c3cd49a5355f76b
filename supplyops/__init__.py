"""Supply-chain operations analytics on Spark.

The package cleans a raw ERP extract (procurement, stock, sales, delivery and
returns), answers business questions over the clean tables, builds chart
datasets and scores vendors and stock rows. Every operator takes and returns
DataFrames built from Spark SQL expressions, so the same code runs on a laptop
or a cluster.
"""

__version__ = "0.1.0"
