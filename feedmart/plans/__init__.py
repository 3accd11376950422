"""Composed loads: the three stages, the run-log envelope and the whole daily run."""
