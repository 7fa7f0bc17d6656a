"""Cross-validated hyperparameter search and comparison of classifier families."""
