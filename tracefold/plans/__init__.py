"""End-to-end jobs that read, compute and write: ingest, extraction, nightly run."""
