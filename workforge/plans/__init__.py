"""Jobs over the warehouse: build, reports, measures, KPIs, checks."""
