"""Salary models, player clustering and forecasts, built on Spark MLlib."""
