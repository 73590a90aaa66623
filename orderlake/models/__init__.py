"""Statistical models over the order history: risk, lead times, spend forecasts, segmentation and delay attribution."""
