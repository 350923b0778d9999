"""Management reporting: business questions, KPIs, dashboard views and approximate aggregates."""
