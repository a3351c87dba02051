"""Subscription analytics on PySpark: from billing feeds to recurring revenue in EUR."""

__version__ = "0.1.0"
