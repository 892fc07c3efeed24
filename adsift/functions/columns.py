"""Scalar column expressions.

Each function takes and returns :class:`pyspark.sql.Column` objects built
from built-in functions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsift import settings as S


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of=None) -> Column:
    """A timestamp literal for ``as_of`` (default :data:`settings.DEFAULT_AS_OF`), read as UTC."""
    t = as_of or S.DEFAULT_AS_OF
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    # An aware datetime becomes the same instant whatever the session time zone.
    return F.lit(t.astimezone(_dt.timezone.utc)).cast("timestamp")


def as_of_day(as_of=None) -> _dt.date:
    """The UTC calendar day of ``as_of`` as a Python date."""
    t = as_of or S.DEFAULT_AS_OF
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is not None:
        t = t.astimezone(_dt.timezone.utc)
    return t.date()


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def blank_to_null(c) -> Column:
    """NULL for NULL or the empty string, so that blank keys never join."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def null_to_blank(c) -> Column:
    """Empty string for NULL, as blanks are written in delivered files."""
    return F.coalesce(col(c), F.lit(""))


def utf8_bytes(c) -> Column:
    return F.octet_length(col(c))


def md5_hex(content) -> Column:
    """Lower-case hex MD5 of a binary column."""
    return F.md5(col(content))


def digest_to_id(md5) -> Column:
    """Write a 32-character digest as 8-4-4-4-12; NULL for any other length."""
    m = col(md5)
    return F.when(
        F.length(m) == 32,
        F.concat_ws("-", F.substring(m, 1, 8), F.substring(m, 9, 4), F.substring(m, 13, 4),
                    F.substring(m, 17, 4), F.substring(m, 21, 12)),
    )


def yyyymmdd_to_date(s) -> Column:
    """Parse exactly eight digits as a calendar date; NULL when not a real date."""
    s = col(s)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def batch_date(csv_file) -> Column:
    """Batch day of a request file: the 8 characters before the first '-' of its name."""
    head = F.substring_index(col(csv_file), "-", 1)
    return F.when(F.length(head) >= 8, yyyymmdd_to_date(F.substring(head, -8, 8)))


def base_name(path) -> Column:
    return F.substring_index(col(path), "/", -1)


def dir_name(path) -> Column:
    """Path up to, not including, its last '/'."""
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)


def fallback_url(url, extensions=S.FALLBACK_EXTENSIONS) -> Column:
    """URL with its query string cut after a media extension, or NULL.

    For each extension in order the pattern ``(.*/.+?EXT)\\?`` is searched; the
    first extension that matches gives the match's group.
    """
    u = col(url)
    tries = []
    for ext in extensions:
        # The leftmost match of the unanchored pattern always starts at a line start, because
        # ``.*`` can absorb any prefix of the line; anchoring there gives the same match
        # without retrying every start position, which is cubic on long URLs.  Only LF ends a
        # line (UNIX_LINES), as in the usual regular-expression dialect of scripting languages.
        pattern = "(?dm)^(.*/.+?" + ext.replace(".", r"\.") + r")\?"
        # Few URLs hold the extension at all, and looking for it is much cheaper than the pattern.
        tries.append(F.when(u.contains(f"{ext}?") & u.rlike(pattern), F.regexp_extract(u, pattern, 1)))
    return F.when(u.contains("?"), F.coalesce(*tries))


def day_dir(kind: str, day) -> Column:
    """``<kind>/YYYY_MM/YYYYMMDD`` for a date column."""
    d = col(day)
    return F.concat_ws("/", F.lit(kind), F.date_format(d, "yyyy_MM"), F.date_format(d, "yyyyMMdd"))


def payload_path(url_date, csv_file, csv_file_number, id_, file_name, per_dir=S.RECORDS_PER_DIR) -> Column:
    """Storage path of a fetched payload; NULL for a blank file name."""
    name = blank_to_null(file_name)
    return F.when(name.isNotNull(), F.concat_ws(
        "/", F.date_format(col(url_date), "yyyyMMdd"), col(csv_file),
        F.floor(col(csv_file_number) / F.lit(per_dir)).cast("string"),
        col(id_).cast("string"), name))


def result_file_name(csv_file) -> Column:
    """Insert ``_result`` before the first '.', or append it when there is none."""
    return F.regexp_replace(col(csv_file), r"^([^.]*)", "$1_result")


def creative_report_name(day) -> Column:
    return F.concat(F.lit("ads_"), F.date_format(col(day), "yyyyMMdd"), F.lit("-1.csv.gz"))


def fetch_speed(size, latency_ms) -> Column:
    """Whole KiB per second, truncated; 0 when the latency is 0 or NULL."""
    kib = F.floor(col(size) / F.lit(1024))
    secs = col(latency_ms) / F.lit(1000.0)
    return F.when(col(latency_ms).isNull() | (col(latency_ms) == 0), F.lit(0)) \
        .otherwise((kib / secs).cast("int")).cast("int")


def file_list_text(files) -> Column:
    """Comma-joined base names of a list, dropping blank items; NULL for a NULL list."""
    kept = F.filter(col(files), lambda x: ~x.rlike(r"^\s*$"))
    return F.array_join(F.transform(kept, lambda x: F.substring_index(x, "/", -1)), ",")


def text_to_file_list(text) -> Column:
    """Inverse of :func:`file_list_text` for non-empty text."""
    return F.when(col(text) == "", F.array().cast("array<string>")).otherwise(F.split(col(text), ","))


def result_label(match_meta) -> Column:
    return F.coalesce(col(match_meta), F.lit(S.FAIL_LABEL))


def domain_allowed(domain, domains) -> Column:
    """Exact allow-list test; ``'*'`` (or None) turns the check off."""
    if domains is None or domains == "*" or (not isinstance(domains, str) and "*" in list(domains)):
        return F.lit(True)
    if isinstance(domains, str):
        domains = [domains]
    return col(domain).isin(list(domains)) & col(domain).isNotNull()


def date_in_range(day, first=None, last=None) -> Column:
    c = F.lit(True)
    if first is not None:
        c = c & (col(day) >= F.lit(first).cast("date"))
    if last is not None:
        c = c & (col(day) <= F.lit(last).cast("date"))
    return c
