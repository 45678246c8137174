"""Scheduled jobs: warehouse builds, publishing, full pipeline runs and incremental updates."""
