"""Batch jobs that modify a warehouse. Each publishes once, so interrupted runs are safe to retry."""
