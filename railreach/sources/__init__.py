"""Input parsing, archive scans and sinks."""
