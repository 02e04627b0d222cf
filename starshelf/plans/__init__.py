"""Whole jobs: loads into the archive, audits, maintenance of the archive."""
