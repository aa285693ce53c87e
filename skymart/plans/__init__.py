"""Batch loads from API responses through bronze and silver to dimensions, facts and forecasts."""
