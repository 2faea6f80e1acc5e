"""Idempotent jobs that populate a lake's raw, staged and curated layers."""
