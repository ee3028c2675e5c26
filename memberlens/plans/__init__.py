"""Assembled plans: the enrichment chain, the birthday reports and the runnable jobs."""
