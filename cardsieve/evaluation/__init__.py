"""Model evaluation: exact and approximate precision and lift, ensemble weight search, and drift detection."""
