"""PySpark jobs that turn raw order and transaction feeds into validated sales tables."""

__version__ = "0.1.0"
