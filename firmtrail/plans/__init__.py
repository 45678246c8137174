"""Warehouse models that transform string-typed data lake rows into history tables and marts."""
