"""Predefined queries over a telemetry folder.

Each query takes `(spark, folder)` and returns a DataFrame. Queries that maintain tables run the underlying
job against a temporary warehouse and return its output; call the job directly to persist the tables.
"""
