"""Bulk archiving: selecting workspaces, moving their files and auditing the move."""
