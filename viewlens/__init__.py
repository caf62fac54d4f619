"""Spark jobs that turn the viewing and search logs of a TV service into warehouse tables."""

__version__ = "0.1.0"
