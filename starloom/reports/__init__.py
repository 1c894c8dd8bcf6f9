"""Sales reports: the ten KPIs, detailed breakdowns and sketch-based estimates."""
