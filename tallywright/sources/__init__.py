"""Data sources and sinks: raw tables, CSV extracts, scratch storage and published releases."""
