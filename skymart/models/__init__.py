"""Models fitted to the readings: closed-form per-city models and cross-city MLlib models."""
