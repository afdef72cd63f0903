"""Models trained on traffic data: device role classification, visit segmentation and footfall forecasting."""
