"""River water quality and rainfall analytics on Spark."""

__version__ = "0.1.0"
