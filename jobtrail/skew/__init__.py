"""Top-N selection, joins and ordered scans that stay parallel under key skew."""
