"""Nightly reporting warehouse for an online retailer, built on Apache Spark.

Raw feeds (orders, CRM customers, product catalogue, inventory) are landed
in Bronze with audit columns, cleansed and historised in Silver, and turned
into a star schema with KPI tables in Gold.  Every transformation is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`ledgerline.plans`
chain them and write partitioned Parquet.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
