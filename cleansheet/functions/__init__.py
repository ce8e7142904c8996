"""Scalar and aggregate expressions.

Each function takes and returns Spark SQL strings, so DataFrame jobs, streams and catalog views can
share one definition.
"""
