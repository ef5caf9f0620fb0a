"""Prepare, explore and segment large tables with PySpark."""

__version__ = "0.1.0"
