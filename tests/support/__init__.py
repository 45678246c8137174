"""Shared test helpers: synthetic data builders, reference implementations and assertions."""
