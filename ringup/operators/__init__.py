"""Reusable DataFrame transformations for plans, reports and streams."""
