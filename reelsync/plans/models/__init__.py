"""Impute missing document values with model predictions, so that filtering and sorting cover every film."""
