"""Jobs that transform the raw inputs into dimensions, enriched sales and model features."""
