"""Stateless column expressions that work on both batch and streaming DataFrames."""
