"""Prediction, clustering and scoring models trained on requests."""
