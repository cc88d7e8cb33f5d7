"""Scheduled batch jobs that persist tables between runs. Each is safe to interrupt and rerun at any point."""
