"""Content identification for large daily batches of media URLs, on Spark.

The package turns customer drops of ad URLs into identified creatives:
verified ingestion, reuse by file name and by payload bytes, fingerprint
matching against a growing index, retry backlogs, ledgers and ordered,
checksummed delivery files.  Every operator is a DataFrame transformation;
the jobs in :mod:`adsift.plans` and :mod:`adsift.streaming` chain them.
"""

__all__ = ["settings", "session"]
