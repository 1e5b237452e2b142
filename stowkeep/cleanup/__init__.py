"""Identify unused files, report why others are retained, and estimate cleanup savings."""
