"""Batch jobs that take input and output paths, compose operators and write the results."""
