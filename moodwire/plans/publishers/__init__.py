"""Reports on news sources: tone bias, reporting lag and influence."""
