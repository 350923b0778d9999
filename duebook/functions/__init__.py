"""Scalar and aggregate helpers that take and return Spark SQL expression strings."""
