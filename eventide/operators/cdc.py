"""Change-data capture: row-change events to inserted-row JSON and to table snapshots.

A change event holds ``table_name``, ``event_type`` and ``after_rows`` (row images as
string maps). Both operators work on a batch table of events and on a stream of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_to_lower_camel(key: Column) -> Column:
    """``user_name`` → ``userName``: first part lower case, later parts capitalised."""
    parts = F.split(key, "_")
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.concat(F.lower(parts[0]), F.array_join(F.transform(rest, lambda p: F.initcap(p)), ""))


def sorted_json(image: Column) -> Column:
    """JSON object of a string map with keys in code-point order, nulls kept."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(image))))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change_id once; a stream remembers every id, so late changes are kept too."""
    return changes.dropDuplicates(["change_id"])


def insert_rows_json(changes: DataFrame, table: str) -> DataFrame:
    """One row per inserted row image of ``table``: ``change_id, row_no, table_name, json``
    with lowerCamel keys. Updates, deletes and statements are ignored."""
    inserts = distinct_changes(changes).filter(
        (F.col("table_name") == table) & (F.upper(F.col("event_type")) == "INSERT"))
    rows = inserts.select("change_id", "table_name", F.posexplode("after_rows").alias("_p", "_img"))
    camel = F.transform_keys(F.col("_img"), lambda k, v: snake_to_lower_camel(k))
    return rows.select("change_id", (F.col("_p") + 1).cast("int").alias("row_no"), "table_name",
                       sorted_json(camel).alias("json"))


def table_snapshot(changes: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Current contents of ``table`` after applying its inserts, updates and deletes in
    (log_file, log_pos, row position) order: the last change per key wins, and a key whose
    last change is a delete is absent. A partial ``max_by`` per key runs before the shuffle."""
    events = distinct_changes(changes).filter(
        (F.col("table_name") == table) & F.upper(F.col("event_type")).isin("INSERT", "UPDATE", "DELETE"))
    images = events.select("log_file", "log_pos", F.upper("event_type").alias("op"),
                           F.posexplode("after_rows").alias("_p", "_img"))
    keyed = images.withColumn(key, F.col("_img")[key]).filter(F.col(key).isNotNull())
    last = keyed.groupBy(key).agg(F.max_by(F.struct("op", "_img"), F.struct("log_file", "log_pos", "_p")).alias("_l"))
    live = last.filter(F.col("_l.op") != "DELETE")
    return live.select(key, *[F.col("_l._img")[c].alias(c) for c in columns if c != key])
