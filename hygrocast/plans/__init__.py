"""Multi-step plans: feature matrices, model training and the scheduled jobs."""
