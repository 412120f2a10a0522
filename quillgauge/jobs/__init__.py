"""Batch jobs that run operators, write the results and report on the output."""
