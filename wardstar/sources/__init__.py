"""Table specs, raw-extract readers and writers, and versioned layer publication."""
