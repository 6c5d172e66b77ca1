"""Spark jobs that turn archived property-portal pages into listings, yields and market reports."""

__version__ = "0.1.0"
