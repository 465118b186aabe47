"""Predefined jobs and reports on the logs collected from the self-service app.

Each takes a SparkSession and the directory containing the tables, and returns a DataFrame. Jobs
that write output use a new directory in the shared scratch space.
"""
