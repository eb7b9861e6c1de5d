"""Readers for the registry, the run history and the snapshot tables, and the
writers of the run's reports."""
