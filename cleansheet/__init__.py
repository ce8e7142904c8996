"""Clean, load and report on related football tables with Apache Spark."""

__version__ = "0.1.0"
