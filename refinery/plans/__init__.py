"""The manufacturing-quality flow: feed specs, silver and gold jobs, reports and full runs."""
