"""Batch jobs that run the plans and publish the results. They are safe to interrupt and rerun."""
