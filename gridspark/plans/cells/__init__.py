"""Jobs over cell requests and logs: KPIs, templates, JSON and redaction."""
