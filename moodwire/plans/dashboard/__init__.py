"""Views that the dashboard renders directly."""
