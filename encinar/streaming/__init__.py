"""Incremental jobs that keep tables current as observation versions arrive."""
