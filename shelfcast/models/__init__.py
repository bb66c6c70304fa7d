"""Feature selection, classifiers and model validation."""
