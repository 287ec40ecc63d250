"""Model training and inference on the tables."""
