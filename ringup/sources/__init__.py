"""Readers that conform tables and marketplace export files to the declared schemas."""
