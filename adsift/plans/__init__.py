"""Jobs that chain operators into the daily workflow: import, fetch, match, sweep, ingest and deliver."""
