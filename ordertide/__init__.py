"""Marketplace order curation and regional delivery analytics on Apache Spark.

The package moves marketplace orders from a raw CSV export through an
append-only order log, broker messages and a staging table into a curated
order fact, and reports delivery time against review score per seller region.
Every step is a DataFrame transform, so the same code runs in batch jobs and
inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
