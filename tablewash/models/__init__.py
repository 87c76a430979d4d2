"""Models trained with Spark ML on the cleaned tables."""
