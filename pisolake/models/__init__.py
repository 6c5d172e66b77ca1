"""Models trained on the listings: prices, areas, rents, risks, segments and forecasts."""
