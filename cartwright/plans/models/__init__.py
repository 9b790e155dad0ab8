"""Scoring, segmentation, recommendation and forecasting models. None trains on post-cutoff data."""
