"""Readers that load platform API responses, connector output and files into DataFrames."""
