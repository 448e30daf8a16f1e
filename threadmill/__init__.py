"""Collect, filter and label video comments with Apache Spark."""

__version__ = "0.1.0"
