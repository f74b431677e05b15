"""The analyses: spatial joins, hot spots, ordinals, fragment layouts, joins, search, quality, de-duplication."""
