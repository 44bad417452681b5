"""Batch jobs that modify warehouse tables. Each job is safe to retry after a failure."""
