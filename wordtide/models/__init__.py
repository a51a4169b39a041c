"""Models fitted to word counts: topic routing, themes, forecasts and row width."""
