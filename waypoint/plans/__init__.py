"""Warehouse jobs and the questions asked of them."""
