"""Catalog table sinks with idempotent writes."""
