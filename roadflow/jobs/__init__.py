"""Batch jobs that read and update stores. Each one is safe to rerun after an interruption."""
