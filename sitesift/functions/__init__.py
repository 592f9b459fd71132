"""Row-level column functions for URLs, pages, text, records and requests."""
