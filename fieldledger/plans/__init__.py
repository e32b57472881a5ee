"""Runnable queries and jobs: each takes a SparkSession and the folder that
holds the stored tables, and returns a DataFrame."""
