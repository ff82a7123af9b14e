"""Jobs that process requested flow runs: extraction, metrics, target routing, checkpoints and caching."""
