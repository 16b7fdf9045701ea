"""Streaming versions of the batch jobs. They handle out-of-order, duplicate and arbitrarily late rows.

Each ``maintain_*`` function starts a streaming query that updates a table in a folder and resumes from the checkpoint
in that folder. Each ``stream_*`` function processes all available data in an input table and returns the result.
"""
