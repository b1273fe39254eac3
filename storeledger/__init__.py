"""storeledger: a PySpark retail analytics library.

Stores, customers and articles arrive as raw text feeds; orders and order
lines are integer fact tables. The library loads and checks them, generates
repeatable order data, and answers the store reports, lookups and batch,
streaming and approximate variants of them, all as DataFrame plans.
"""

__version__ = "0.1.0"
