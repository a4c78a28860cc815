"""Batch jobs that update warehouse tables. Every job is safe to rerun."""
