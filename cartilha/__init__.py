"""Cartilha: Spark pipelines for child-literacy results and targets, from raw deliveries to reports."""

__version__ = "0.1.0"
