"""Lumenfold: feature engineering and stacked regression models for yearly panel data on Spark."""

__version__ = "0.3.0"
