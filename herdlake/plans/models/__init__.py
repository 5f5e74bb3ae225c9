"""Models built on the star schema: effect estimates, segmentation, projections and forecasts."""
