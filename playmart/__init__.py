"""A star-schema warehouse of song plays, loaded from JSON and run on PySpark."""

__version__ = "0.1.0"
