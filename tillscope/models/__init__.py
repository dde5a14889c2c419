"""Scoring, segmentation, recommendation and forecasting models, each evaluated on held-out data."""
