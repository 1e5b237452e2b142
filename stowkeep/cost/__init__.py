"""Workspace archiving cost estimates and break-even analysis by location and storage class."""
