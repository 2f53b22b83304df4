"""Batch jobs that write tables and exports. Every job is safe to rerun after an interruption."""
