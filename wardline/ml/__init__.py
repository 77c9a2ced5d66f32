"""Feature preprocessing, data splits, classifiers and model explainability."""
