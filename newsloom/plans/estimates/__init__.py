"""Jobs that compute approximate results from summaries that are bounded in size or much smaller than the data."""
