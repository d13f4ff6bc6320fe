"""Batch jobs over stored tables. Every job is safe to rerun after an interruption."""
