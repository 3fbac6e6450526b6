"""Scoring and forecasting models trained on the agency's historical data."""
