"""Readers for the input tables and for directories of delivered files."""
