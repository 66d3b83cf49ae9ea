"""Collect, land, stage and analyse video catalogs with PySpark."""

__version__ = "0.1.0"
