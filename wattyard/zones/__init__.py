"""Interval forecasting of zone load and busy ratio, trained on hourly readings."""
