"""Spark jobs that transform raw e-commerce clickstream data into validated, model-ready tables."""

__version__ = "0.1.0"
