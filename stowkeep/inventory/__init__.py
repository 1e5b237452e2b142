"""Object inventory: sizes, duplicates, ages, estimates and maintenance."""
