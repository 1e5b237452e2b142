"""Reports across all workspaces: location, size, monthly cost and tags."""
