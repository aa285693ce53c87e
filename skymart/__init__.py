"""A Spark weather warehouse: API polling, layered tables, facts, forecasts and quality checks."""

__version__ = "0.1.0"
