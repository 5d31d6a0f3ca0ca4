"""Batch jobs that read from and write to a warehouse. Each is safe to retry after a failure."""
