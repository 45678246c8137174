"""Dashboard queries over the marts. All further aggregation runs in Spark."""
