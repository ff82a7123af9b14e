"""Data maintenance jobs: archive retention, story takedowns and corrupt file recovery."""
