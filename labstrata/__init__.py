"""A sequencing lab's data warehouse on Spark: staging, Data Vault, marts and event streams."""

__version__ = "0.1.0"
