"""Rating, forecasting and optimisation models."""
