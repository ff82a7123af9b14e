"""Writers for warehouse tables, JSON documents, checkpoints, metrics and external databases."""
