"""Broker flows: predict stock surges from a wide panel of lagged indicators."""
