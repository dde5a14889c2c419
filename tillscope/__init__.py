"""Shopper, payment and sales analytics for e-commerce, built on PySpark."""

__version__ = "0.2.0"
