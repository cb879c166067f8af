"""Batch jobs that maintain the warehouse tables. Each job is safe to rerun."""
