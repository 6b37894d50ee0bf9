"""Table specs, readers and writers, and the layout of stored tables."""
