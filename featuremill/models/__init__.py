"""Training, tuning, persistence and scoring of supervised models."""
