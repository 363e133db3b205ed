"""Scoring, forecasting and clustering models trained on the log."""
