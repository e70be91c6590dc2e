"""Retail sales analytics on Apache Spark: rankings, loads, audits, streams and models."""
