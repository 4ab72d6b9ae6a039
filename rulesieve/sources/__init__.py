"""Readers for the message, rule, cohort and log tables and for configuration files."""
