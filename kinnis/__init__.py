"""Spark-native analytics for a real-estate marketplace.

Five stored tables (users, properties, property_images, favorites, inquiries)
and four raw incoming batches are read as Parquet.  On top of them the package
offers ranked reports, integrity checks, bulk loads with first-come-first-served
duplicate skipping and dense surrogate keys, reproducible synthetic data
generation, JDBC import/export and Structured Streaming loads.  Everything is
expressed with DataFrame operations so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
