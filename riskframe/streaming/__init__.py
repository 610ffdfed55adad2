"""Structured Streaming jobs over arriving order, charge and dispute files.

Each job keeps its state in a checkpoint folder and publishes through a versioned table
keyed by micro-batch id, so a job stopped at any point resumes without losing or
double-counting rows.
"""
