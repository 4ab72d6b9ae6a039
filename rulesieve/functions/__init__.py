"""Column expressions for calendar features, label lists and pattern matching."""
