"""Convert a securities master to another platform's schema and taxonomy, and validate the result."""

__version__ = "0.1.0"
