"""Readers and writers for the survey's tables, layers, listings and logs."""
