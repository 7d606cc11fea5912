"""quillstock: order-desk analytics on Spark.

DataFrame-in, DataFrame-out jobs over an append-only stock and cash ledger,
a product catalog, customer requests, order lines, past quotes, logged model
outputs, recorded negotiations and agent activity logs.
"""

__all__ = ["session"]
