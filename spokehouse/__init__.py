"""Retail reports, warehouse loads and streaming jobs for Apache Spark."""
