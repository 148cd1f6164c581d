"""Composed jobs: the pipeline over a set of raw feeds, and the runnable queries."""
