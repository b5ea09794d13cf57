"""Models trained on the log: recommendations, purchase propensity, segmentation and forecasting."""
