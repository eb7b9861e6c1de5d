"""Profiles, per-profile suites and the end-to-end release-QA run."""
