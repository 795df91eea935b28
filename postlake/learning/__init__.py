"""Machine learning models, each trained on the full set of stored posts and persisted for later batches."""
