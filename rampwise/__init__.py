"""Flight difficulty scoring and ground operations analytics on Apache Spark."""

__version__ = "0.1.0"
