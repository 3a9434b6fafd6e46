"""A PySpark data lake that turns raw retail feeds into validated tables, reports and models."""

__version__ = "0.1.0"
