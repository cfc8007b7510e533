"""Load, clean, publish and validate taxi trip records with PySpark."""

__version__ = "0.1.0"
