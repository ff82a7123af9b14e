"""Data-quality reports on landed files and on the article feed."""
