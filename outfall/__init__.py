"""Outfall: find, explain and respond to cloud egress spending with Spark."""

__version__ = "0.1.0"
