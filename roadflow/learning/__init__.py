"""Model fitting.

Spark ML is suited to fitting a single large model. The per-target models require millions of small
fits instead, so Spark groups their examples and each task fits a batch of groups.
"""
