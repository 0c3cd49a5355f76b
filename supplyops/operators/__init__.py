"""Table operators reused across the jobs: dedupe, ordering, medians, sampling, integrity."""
