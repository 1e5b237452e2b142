"""Workspace data models and the files they reference."""
