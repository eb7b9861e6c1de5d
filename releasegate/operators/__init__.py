"""DataFrame operators: release selection, checks and alerts."""
