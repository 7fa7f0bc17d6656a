"""Spark ML stages for feature preprocessing, fitted on training data and applicable to any dataset."""
