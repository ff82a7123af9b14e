"""Jobs that load records into warehouse tables."""
