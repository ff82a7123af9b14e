"""Jobs that process landed pages: scraping, link diagnostics, fetch health and the link graph."""
