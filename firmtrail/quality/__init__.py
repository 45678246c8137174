"""Data quality checks: non-blocking source checks, and model checks that gate publishing."""
