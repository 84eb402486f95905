"""shoplake: a Spark-native retail lakehouse for nested shop API data.

Landed cart, product and user documents are reduced to their current versions,
flattened into bronze tables, joined into silver entities and published as a gold star
schema, with data-quality checks and sales, customer and rating analytics on top.
"""

__version__ = "0.1.0"
