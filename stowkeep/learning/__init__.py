"""Models trained on copy logs, submissions and listings."""
