"""Conversion and churn prediction models built with Spark ML."""
