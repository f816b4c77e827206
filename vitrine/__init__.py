"""Exhibition listing analytics on Spark: from landed JSON feeds to raw tables, marts and models."""

__version__ = "0.1.0"
