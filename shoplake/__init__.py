"""shoplake: e-commerce ELT and analytics on Spark.

Daily landing feeds (orders, order lines, customers, products) are upserted by
key into base tables with batch lineage; staging models, marts, data-quality
checks and a run log are built from them with the DataFrame API.
"""

__version__ = "0.1.0"
