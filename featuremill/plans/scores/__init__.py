"""Segment scores of several models: voting, pooling per recording, and evaluation."""
