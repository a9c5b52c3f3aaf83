"""The partner wire format: one JSON object per line.

A line is valid when, apart from JSON white space around it, it is a single
JSON object in standard (double-quoted) syntax whose members are

    unixTime    a JSON integer in [0, 253402300799]
    categoryId  a JSON integer in INT range
    ip          a JSON string, or a JSON number taken as text
    actionType  a JSON string

none of them missing or null.  Other members are ignored.  Validation runs in
the JVM: the line is parsed once into a VARIANT and each member's JSON type is
checked before it is extracted, so no value can fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_screen.config import MAX_EPOCH_SECONDS

WIRE_FIELDS = ("unixTime", "categoryId", "ip", "actionType")
_JSON_WS = " \t\r\n"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


_MEMBERS = "struct<unixTime variant, categoryId variant, ip variant, actionType variant>"


def single_value(text: Column) -> Column:
    """The JSON value that ``text`` holds; null if anything but white space stands before or after it.

    The parser stops after the first value, so the text is parsed as the first
    of two elements: what follows a value then spoils or lengthens the array.
    """
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.when(F.size(both) == 2, F.get(both, 0))


def parse_wire(df: DataFrame, line_col: str = "value", latest: int = MAX_EPOCH_SECONDS) -> DataFrame:
    """Adds the four wire fields and ``reason``.

    Valid lines get the fields and a null reason; any other line gets null
    fields and a non-empty reason.  Input rows are kept one for one.  The
    line is parsed once; the four members are pulled out together and each
    is type-checked before its value is read.  ``latest`` is the largest
    unixTime accepted.
    """
    line = F.col(line_col)
    members = F.try_variant_get(single_value(line), "$", _MEMBERS)
    kinds = F.struct(*[F.schema_of_variant(F.col("__m")[n]).alias(n) for n in WIRE_FIELDS])
    values = F.struct(
        F.try_variant_get(F.col("__m.unixTime"), "$", "bigint").alias("unixTime"),
        F.try_variant_get(F.col("__m.categoryId"), "$", "bigint").alias("categoryId"),
        F.try_variant_get(F.col("__m.ip"), "$", "string").alias("ip"),
        F.try_variant_get(F.col("__m.actionType"), "$", "string").alias("actionType"),
    )
    k, val = F.col("__k"), F.col("__val")
    missing = [F.when(k[n].isNull() | (k[n] == "VOID"), F.lit(f"{n} missing or null")) for n in WIRE_FIELDS]
    ip_kind = k["ip"]
    ip_ok = ip_kind.isin("STRING", "BIGINT", "DOUBLE") | ip_kind.startswith("DECIMAL")
    reason = F.coalesce(
        F.when(line.isNull(), F.lit("no line")),
        F.when(~F.rtrim(line, F.lit(_JSON_WS)).endswith("}"), F.lit("not a single JSON object")),
        F.when(F.col("__m").isNull(), F.lit("not a valid JSON object")),
        *missing,
        F.when(k["unixTime"] != "BIGINT", F.lit("unixTime is not a JSON integer")),
        F.when((val["unixTime"] < 0) | (val["unixTime"] > latest), F.lit("unixTime out of range")),
        F.when(k["categoryId"] != "BIGINT", F.lit("categoryId is not a JSON integer")),
        F.when((val["categoryId"] < _INT_MIN) | (val["categoryId"] > _INT_MAX), F.lit("categoryId out of range")),
        F.when(~ip_ok, F.lit("ip is not a string or number")),
        F.when(k["actionType"] != "STRING", F.lit("actionType is not a JSON string")),
    )
    ok = reason.isNull()
    # Parsing changes how a number is written (7.50, 1e3), so a numeric ip is the text in the line that has its value.
    numbers = F.regexp_extract_all(line, F.lit(r'"ip"\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda n: n.cast("double") == F.col("__val.ip").cast("double"))
    ip = F.when(ip_kind == "STRING", val["ip"]).otherwise(F.coalesce(F.get(same, F.size(same) - 1), val["ip"]))
    # The result leaves through a generator: filters written on the parsed
    # columns then stay above it instead of being pushed down as copies of
    # the whole parse, so each line is parsed exactly once.
    parsed = F.struct(
        F.when(ok, val["unixTime"]).alias("unixTime"),
        F.when(ok, val["categoryId"].cast("int")).alias("categoryId"),
        F.when(ok, ip).alias("ip"),
        F.when(ok, val["actionType"]).alias("actionType"),
        reason.alias("reason"),
    )
    keep = [c for c in df.columns if c not in (*WIRE_FIELDS, "reason")]
    return (
        df.withColumn("__m", members)
        .withColumns({"__k": kinds, "__val": values})
        .select(*keep, F.inline(F.array(parsed)))
    )


def unwrap_payload(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``line`` and ``enveloped``: the connector envelope's payload string, or the text itself.

    Only one level is removed; a bare wire line has no string ``payload``
    member and comes back unchanged, and null stays null.  The text is
    parsed once per record.
    """
    payload = F.try_variant_get(single_value(F.col(text)), "$.payload", "variant")
    is_env = F.coalesce(F.schema_of_variant(F.col("__p")) == "STRING", F.lit(False))
    return (
        df.withColumn("__p", payload)
        .withColumns(
            {
                "line": F.when(is_env, F.try_variant_get(F.col("__p"), "$", "string")).otherwise(F.col(text)),
                "enveloped": is_env,
            }
        )
        .drop("__p")
    )


def utf8_text(binary: str | Column) -> Column:
    """Bytes decoded as UTF-8; null when the bytes are null or not valid UTF-8."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.try_validate_utf8(b.cast("string"))


def wire_json(
    unix_time: str = "unixTime", category: str = "categoryId", ip: str = "ip", action: str = "actionType"
) -> Column:
    """One wire record as a JSON line with epoch seconds."""
    return F.to_json(
        F.struct(
            F.col(unix_time).cast("long").alias("unixTime"),
            F.col(category).cast("int").alias("categoryId"),
            F.col(ip).alias("ip"),
            F.col(action).alias("actionType"),
        )
    )


def connector_envelope(line: str | Column) -> Column:
    """Wraps a line the way the file connector does: {"schema": ..., "payload": line}."""
    t = F.col(line) if isinstance(line, str) else line
    return F.to_json(
        F.struct(
            F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional")).alias("schema"),
            t.alias("payload"),
        )
    )
