"""Batch jobs that take table names and folders, combine operators and save the results."""
