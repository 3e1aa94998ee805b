"""Spark analytics jobs for electric-vehicle charging networks."""

__version__ = "0.1.0"
