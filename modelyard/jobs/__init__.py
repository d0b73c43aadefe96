"""Restartable batch jobs that take DataFrames and write to an output directory."""
