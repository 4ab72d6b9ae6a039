"""MLlib models trained on manual reviews, rule hits and stored results."""
