"""DataFrame operators of the workflow, grouped by the table they mostly work on."""
