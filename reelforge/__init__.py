"""Film catalog, rating and metadata preparation on Apache Spark."""

__version__ = "0.1.0"
