"""Predefined queries. Each takes a SparkSession and an exports folder or ``Deployment``, and returns a DataFrame.

Queries that can be expressed in SQL have an independent reference implementation in ``sql/``, used by the tests.
"""
