"""Label text messages on Spark using a table of regular-expression rules."""

__version__ = "0.1.0"
