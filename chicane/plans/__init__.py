"""Idempotent multi-step jobs that read, transform and write tables."""
