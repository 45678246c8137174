"""Company statistics with full history, built on Spark from files that publishers overwrite."""

__version__ = "0.2.0"
