"""Build, migrate and validate a dimensional warehouse on Apache Spark."""

__version__ = "0.1.0"
