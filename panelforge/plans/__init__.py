"""End-to-end jobs: ingest, audit and universe selection over a landing zone."""
