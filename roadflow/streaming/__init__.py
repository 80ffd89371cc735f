"""Structured Streaming jobs. Each keeps a store up to date and resumes from its checkpoint."""
