"""Model training and inference."""
