"""Idempotent batch steps that keep lake tables up to date."""
