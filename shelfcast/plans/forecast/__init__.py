"""Jobs that train, evaluate and apply demand forecasts."""
