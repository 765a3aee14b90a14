"""PySpark jobs for sales analytics on a retail star schema."""

__version__ = "0.1.0"
