"""Statistical models of players and revenue: predictions, segments, intervals and forecasts."""
