"""Spark jobs for managing storage across a fleet of research workspaces."""

__version__ = "0.1.0"
