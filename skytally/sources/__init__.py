"""Storage layout, readers and writers."""
