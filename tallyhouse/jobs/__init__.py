"""Batch jobs that write the warehouse tables. Each is safe to rerun after an interruption at any point."""
