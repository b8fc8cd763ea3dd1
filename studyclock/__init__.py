"""Turnaround, backlog and quality reporting for a remote radiology reading service, on Spark."""
