"""Load, validate and analyse book-catalogue dumps with Apache Spark."""

__version__ = "0.1.0"
