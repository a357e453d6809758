"""Farehouse: a PySpark taxi trip warehouse, from raw source files to a validated star schema and reports."""
