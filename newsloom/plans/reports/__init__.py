"""Operational reports on ingestion volume and throughput."""
