"""Batch jobs that modify stored tables. Each is safe to rerun if interrupted at any point."""
