"""Whole jobs that load named tables from a folder and return their results."""
