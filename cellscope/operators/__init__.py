"""DataFrame operators: ordered per-device scans, features, labels, ingest rules, conditioning and status."""
