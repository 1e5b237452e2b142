"""Ingestion of raw landing files into the typed tables that all other jobs read."""
