"""The analysis job and the tables it serves to the dashboard."""
