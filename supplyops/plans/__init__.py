"""Business jobs: cleaning, reports, chart datasets, scoring and publishing."""
