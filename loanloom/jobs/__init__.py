"""Batch jobs that persist their results and can resume after an interruption."""
