"""Copy log audits: attempted copies, their outcomes and current file locations."""
