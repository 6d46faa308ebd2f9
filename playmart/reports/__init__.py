"""Reports on listening activity: charts, totals, payouts and a denormalized table for ad hoc analysis."""
