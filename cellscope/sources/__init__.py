"""Scans, sinks and exports: the stored telemetry table, landing uploads and wire formats."""
