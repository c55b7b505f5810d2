"""Per-symbol models: distributed sufficient statistics in Spark, small solves per symbol."""
