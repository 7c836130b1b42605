"""Relational, ranking, graph and sketch operators over DataFrames."""
