"""Writers for reports, path lists and stored tables. Nothing is overwritten in place."""
