"""Streaming loads and running counts over arriving movement reports."""
