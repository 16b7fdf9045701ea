"""Racket sensors: from raw six-axis recordings to predicted player traits."""
