"""Batch jobs. Each job processes its input, updates a warehouse and reports the result."""
