"""The retail warehouse: silver and gold tables, quality checks, reports and jobs."""
