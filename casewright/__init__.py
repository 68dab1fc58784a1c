"""Load, profile and classify tables of cases with PySpark."""

__version__ = "0.1.0"
