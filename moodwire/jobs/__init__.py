"""Batch jobs. Each takes DataFrames and an output directory, writes results and logs a summary.

Outputs that can grow with the data, such as rejected rows, are written as tables alongside the
results. Every job is safe to rerun after an interruption.
"""
