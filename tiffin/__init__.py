"""Tiffin: a Bronze, Silver and Gold data lake for food-delivery order events, built on plain PySpark."""

__version__ = "0.1.0"
