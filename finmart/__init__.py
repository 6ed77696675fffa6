"""A star-schema warehouse for card transactions, stock prices and exchange rates, built on PySpark."""

__version__ = "0.1.0"
