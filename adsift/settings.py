"""Default thresholds of the workflow.

Every operator takes these as keyword arguments; the values here are only
defaults, chosen to reproduce the established daily workflow.
"""

import datetime as _dt

# Instant used when a caller gives none: the day after the last
# request day, at noon UTC.  Operators never read the wall clock.
DEFAULT_AS_OF = _dt.datetime(2016, 10, 29, 12, 0, 0, tzinfo=_dt.timezone.utc)

# Name reuse: names longer than this many UTF-8 bytes may be reused ...
REUSE_MIN_NAME_BYTES = 10
# ... from a root at most this many days older than the request.
REUSE_WINDOW_DAYS = 60

# After this many failed attempts the query string is cut and the URL tried once more.
FALLBACK_AFTER_ATTEMPTS = 5
# Media extensions tried, in this order, when cutting a query string; the
# empty extension comes last.
FALLBACK_EXTENSIONS = (".mp4", ".f4v", ".flv", ".m4a", ".ogg", ".mp3", ".wav", ".swf", "")

# Similarity thresholds, in percent of the sample's and of the entry's features.
SAMPLE_MIN_PERCENT = 22
REFERENCE_MIN_PERCENT = 22
# Bytes per fingerprint block.
BLOCK_BYTES = 32

# Dispatch sizes.
NEW_BATCH = 1000
FETCH_RETRY_BATCH = 1000
MATCH_RETRY_BATCH = 100

# Fetch retries: partial size limit, horizon offset from the newest day, and
# the number of retries in flight above which no new retry is selected.
MAX_PARTIAL_BYTES = 52_428_800
RETRY_HORIZON_DAYS = -10
MAX_RETRIES_IN_FLIGHT = 10_000

# Match retries are offered while the request is younger than this.
MATCH_RETRY_ACTIVE_SECONDS = 5_184_000

# Batch gate for creative drops.
GATE_MIN_BATCH = 200
GATE_MAX_BAD_PERCENT = 2

# Length audit, in UTF-8 bytes.
MAX_NAME_BYTES = 256
MAX_URL_BYTES = 2048

# Payloads per storage directory level.
RECORDS_PER_DIR = 10_000

# Look-back windows in days, relative to the day of ``as_of``.
IMPORT_DAYS = (-7, -1)
DELIVERY_DAYS = (-55, -49)
DELIVERY_RESUME_FROM = -56
CREATIVE_DAYS = (-3, 0)
DELIVERY_NOT_BEFORE = _dt.time(8, 0, 0)

# Result label written for every request without an identifier.
FAIL_LABEL = "Fail"

# Required keys of task records per queue.
FETCH_KEYS = ("id", "url", "domain", "filename", "date", "csv_file", "csv_file_number")
MATCH_KEYS = ("id", "file_md5", "csv_file", "csv_file_number", "video_path", "url_date")
MATCH_RETRY_KEYS = MATCH_KEYS + ("feature_dir",)
