"""Row-level expressions: numbers, calendar features, CSV fields, scores and vectors."""
