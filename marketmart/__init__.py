"""A marketplace data warehouse on PySpark: ETL, star schema, quality checks, reports and models."""

__version__ = "0.1.0"
