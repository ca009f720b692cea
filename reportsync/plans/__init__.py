"""Batch jobs. Each takes the current time as an argument and updates a warehouse or writes files."""
