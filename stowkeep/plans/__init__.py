"""Transfer plans: source-to-destination file mappings for copies, restores and downloads."""
