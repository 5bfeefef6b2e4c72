"""Decoding of app-event JSON payloads into typed columns.

A payload parses when, with JSON white space around it allowed, it is exactly one JSON object.
``nu``, ``nu2`` and ``time`` take a JSON integer or a string holding one; a missing key or a
JSON null gives 0; anything else rejects the record as ``bad_field``. Every other failure is
``not_json``. String fields are copied as sent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import APP_EVENT_JSON

_JSON_WS = r"[ \t\n\r]"
_INT = r"^-?[0-9]+\z"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def event_json_body(text: Column) -> Column:
    """The payload with surrounding JSON white space removed."""
    return F.regexp_replace(text, rf"^{_JSON_WS}+|{_JSON_WS}+$", "")


def event_json_struct(body: Column) -> Column:
    """The payload's fields as text (plus ``_corrupt``) - evaluate once, in its own projection."""
    return F.from_json(body, APP_EVENT_JSON, _JSON_OPTIONS)


def event_fields(text: Column, body: Column, j: Column) -> list[Column]:
    """Typed fields and ``_reason`` (null, ``not_json`` or ``bad_field``) from the text, its
    trimmed body and the parsed struct ``j``; each of the three must be an already computed
    column so that the JSON is parsed once per record."""
    # Wrapped in brackets, the body must be an array of exactly one value: this rejects text
    # after the object, which the struct parser would ignore.
    single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    is_object = (
        text.isNotNull() & body.startswith("{") & body.endswith("}") & j.isNotNull() & j["_corrupt"].isNull()
        & F.coalesce(single, F.lit(False))
    )

    def bad(field: str, type_name: str) -> Column:
        v = j[field]
        return v.isNotNull() & ~(v.rlike(_INT) & v.try_cast(type_name).isNotNull())

    bad_field = bad("nu", "int") | bad("nu2", "int") | bad("time", "bigint")
    reason = F.when(~is_object, F.lit("not_json")).when(bad_field, F.lit("bad_field"))
    return [
        j["device"].alias("device"),
        j["deviceType"].alias("device_type"),
        j["os"].alias("os"),
        j["event"].alias("event"),
        j["net"].alias("net"),
        j["channel"].alias("channel"),
        j["uid"].alias("uid"),
        F.coalesce(j["nu"].try_cast("int"), F.lit(0)).alias("nu"),
        F.coalesce(j["nu2"].try_cast("int"), F.lit(0)).alias("nu2"),
        j["ip"].alias("ip"),
        F.coalesce(j["time"].try_cast("bigint"), F.lit(0).cast("bigint")).alias("time"),
        j["version"].alias("version"),
        j["province"].alias("province"),
        j["city"].alias("city"),
        F.get_json_object(j["product"], "$.category").alias("category"),
        F.get_json_object(j["product"], "$.name").alias("product"),
        reason.alias("_reason"),
    ]
