"""Statistical models of tone, trained and applied with Spark."""
