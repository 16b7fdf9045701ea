"""Pipelines that predict solar generation from daily plant and weather reports."""
