"""End-to-end batch jobs that select input, apply operators and update tables."""
