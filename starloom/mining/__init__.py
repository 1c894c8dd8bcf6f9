"""Sales data mining: identity resolution, market basket analysis, segmentation and forecasting."""
