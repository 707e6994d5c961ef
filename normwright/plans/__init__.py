"""Workflows and analyses implemented as transformations of raw DataFrames. They work on any Spark source."""
