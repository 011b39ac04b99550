"""Models trained and applied on Spark: a random forest classifier and an isolation forest."""
