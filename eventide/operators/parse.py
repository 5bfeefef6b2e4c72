"""Tolerant parsing of raw inputs into typed tables, with quarantine of what does not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.events import event_fields, event_json_body, event_json_struct
from eventide.functions.numbers import DECIMAL_PATTERN
from eventide.functions.text import split_drop_trailing, strip_control
from eventide.schemas import APP_EVENT_COLUMNS
from eventide.sources.topic import RECORD_KEY, with_text


def decode_app_events(records: DataFrame) -> DataFrame:
    """Every record with its parsed fields and ``_reason`` (null when it parses).

    Copies of a record (equal topic, partition and offset) are not yet removed.
    """
    keep = ["record_id", "topic", "partition", "offset", "timestamp", "text"]
    staged = (with_text(records)
              .select(*keep, event_json_body(F.col("text")).alias("_body"))
              .select(*keep, "_body", event_json_struct(F.col("_body")).alias("_j")))
    return staged.select(*keep, *event_fields(F.col("text"), F.col("_body"), F.col("_j")))


def parse_app_events(records: DataFrame, with_arrival: bool = True) -> DataFrame:
    """Typed app events, one row per distinct record whose value parses.

    Parsing happens before the de-duplication shuffle, so only the typed columns a caller
    keeps travel through it (the raw payload, with its occasional multi-KB unknown keys,
    does not). ``timestamp`` (broker time) is kept for arrival ordering when ``with_arrival``.
    """
    cols = APP_EVENT_COLUMNS + (["timestamp"] if with_arrival else [])
    # De-duplicate first and filter after: a filter below the parsing projection would be
    # pushed into it and parse every payload once more.
    return (decode_app_events(records).select(*cols, "_reason").dropDuplicates(RECORD_KEY)
            .filter(F.col("_reason").isNull()).drop("_reason"))


def rejected_app_events(records: DataFrame) -> DataFrame:
    """The dead letter of :func:`parse_app_events`: distinct records whose value does not parse."""
    decoded = decode_app_events(records)
    return (decoded.select("record_id", "topic", "partition", "offset", F.col("_reason").alias("reason"),
                           F.when(F.col("_reason").isNotNull(), F.col("text")).alias("raw"))
            .dropDuplicates(RECORD_KEY).filter(F.col("reason").isNotNull()))


def classify_traffic_lines(lines: DataFrame) -> DataFrame:
    """Each ``(seq, line)`` with parsed ``time, domain, traffic`` and ``ok``.

    Fields are split on ',' (trailing empty fields dropped) and trimmed of characters up to
    U+0020. A line parses with at least three fields: the first an optional sign and digits,
    the second non-empty, the third a finite decimal number. Extra fields are ignored.
    """
    fields = F.transform(split_drop_trailing(F.col("line"), ","), strip_control)
    t, d, x = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    time = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    traffic = F.when(x.rlike(DECIMAL_PATTERN), x.try_cast("double"))
    traffic = F.when(~F.isnan(traffic) & (F.abs(traffic) != F.lit(float("inf"))), traffic)
    ok = (F.size(fields) >= 3) & time.isNotNull() & (F.length(d) > 0) & traffic.isNotNull()
    return lines.select("seq", "line", time.alias("time"), d.alias("domain"), traffic.alias("traffic"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))


def parse_traffic_lines(lines: DataFrame) -> DataFrame:
    """Access rows ``(seq, time, domain, traffic)`` of the lines that parse."""
    return classify_traffic_lines(lines).filter("ok").select("seq", "time", "domain", "traffic")


def rejected_traffic_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of access-log lines that do not parse, with their ``seq``."""
    return classify_traffic_lines(lines).filter(~F.col("ok")).select("seq", "line")
