"""Read-only analyses of postings, datasets, predictions and training runs."""
