"""Jobs over the feeds: loads, facts, dimensions, serving tables, KPIs and audits."""
