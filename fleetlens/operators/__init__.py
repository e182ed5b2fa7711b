"""DataFrame operators: cleaning, facts, metrics, history, quality, incremental loads."""
