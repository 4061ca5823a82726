"""Theme and source rankings that determine what the dashboard shows."""
