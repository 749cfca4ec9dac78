"""Labour-market monitoring on Spark: from landed vacancy pages to daily marts and reports."""

__version__ = "0.1.0"
