"""Distributed classifiers with the Spark ML estimator interface."""
