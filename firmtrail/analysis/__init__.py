"""Analyses built on the models: change history, point-in-time views and estimates."""
