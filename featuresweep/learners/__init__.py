"""Models trained on the feature matrix, and their hyperparameter searches."""
