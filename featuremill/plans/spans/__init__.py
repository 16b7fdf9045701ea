"""Span extraction pipelines for labelled posts: input encoding, prediction and evaluation."""
