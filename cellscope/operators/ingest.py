"""Validation and normalisation of raw uploads into stored telemetry rows.

A body is one JSON object.  Rejects, first match wins:

* ``Missing body``: the body is NULL;
* ``Malformed JSON``: not a JSON object (unparseable, truncated, not an
  object, or trailing text after the object);
* ``Missing required fields``: ``timestamp`` absent or falsy (null, ``""``,
  0, false), or the key ``voltage`` or ``soc`` absent (an explicit null passes);
* ``Invalid timestamp``: text that is not ISO-8601, or a value that is
  neither text nor a number.

Accepted rows get ``ts`` (ISO text in UTC, text without an offset read as
UTC, numbers as epoch milliseconds), numbers parsed by their leading decimal
("3.9V" is 3.9, "abc" is NULL), a falsy temperature as NULL (numeric 0
included, text "0" kept), the optional ``current`` as ``current_ma`` and
four NULL placeholders.  Parsing uses Spark's VARIANT type, so it runs in the
JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.operators.charging import charging_flag
from cellscope.operators.sequence import reuse
from cellscope.schema import INGESTED

MISSING_BODY = "Missing body"
MALFORMED = "Malformed JSON"
MISSING_FIELDS = "Missing required fields"
INVALID_TS = "Invalid timestamp"
REASONS = [MISSING_BODY, MALFORMED, MISSING_FIELDS, INVALID_TS]

ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
WITHOUT_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?$"
LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# The columns read from a body, and their keys in it.
KEYS = {"ts": "timestamp", "voltage": "voltage", "soc": "soc", "temperature": "temperature", "current_ma": "current"}
# Largest time value a JavaScript Date accepts, in milliseconds.
MAX_EPOCH_MS = 8.64e15


def _kind(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def _is_number(kind: Column) -> Column:
    return kind.rlike(NUMERIC_TYPE)


def _number(v: Column, kind: Column) -> Column:
    as_text = F.regexp_extract(v.try_cast("string"), LEADING_NUMBER, 1).try_cast("double")
    return F.when(kind == "STRING", as_text).when(_is_number(kind), v.try_cast("double"))


def _falsy(v: Column, kind: Column) -> Column:
    """JavaScript falsiness of a JSON value: absent, null, false, 0 or empty text."""
    return (
        v.isNull()
        | (kind == "VOID")
        | ((kind == "BOOLEAN") & (v.try_cast("string") == "false"))
        | ((kind == "STRING") & (v.try_cast("string") == ""))
        | (_is_number(kind) & (v.try_cast("double") == 0))
    )


def _timestamp(v: Column, kind: Column) -> Column:
    """ISO-8601 text (no offset means UTC) or epoch milliseconds; NULL otherwise."""
    text = v.try_cast("string")
    millis = v.try_cast("double")
    # Spark reads times with seconds only.
    full = F.regexp_replace(text, WITHOUT_SECONDS, "$1:00$2")
    from_text = F.when(text.rlike(ISO_8601), F.trim(full).try_cast("timestamp"))
    from_millis = F.when(F.abs(millis) <= F.lit(MAX_EPOCH_MS), F.timestamp_millis(millis.cast("long")))
    return F.when(kind == "STRING", from_text).when(_is_number(kind), from_millis)


def _with_fields(df: DataFrame) -> DataFrame:
    """Add ``_fields``: the body's values under ``KEYS``, NULL unless the whole body is one JSON object."""
    body = F.col("body")
    shaped = body.rlike(r"^\s*\{") & body.rlike(r"\}\s*$")
    # The parser ignores what follows a value. So the body is read as the first of two array elements, of which the second
    # holds the body's own hash: text after the object either breaks the syntax, adds an element or takes the hash's place.
    mark = F.xxhash64(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"mark":'), mark.cast("string"), F.lit("}]"))
    # One cast takes all values out, where each ``variant_get`` would search the body again.
    fields = ", ".join(f"{key}: variant" for key in KEYS.values())
    read = F.call_function("try_parse_json", wrapped).try_cast(f"array<struct<{fields}, mark: bigint>>")
    whole = (F.size("_read") == 2) & (F.col("_read")[1]["mark"] == mark)
    return df.withColumn("_read", F.when(shaped, read)).withColumn("_fields", F.when(whole, F.col("_read")[0])).drop("_read")


def parse_payloads(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (NULL when accepted) and the normalised columns.

    Each projection names what the next one reads more than once, so that it is computed once per row.
    """
    kept = [c for c in df.columns if c not in ("reject_reason", *KEYS)]
    value = {name: F.col(f"_fields.{key}") for name, key in KEYS.items()}
    kind = {name: F.col(f"_{name}_kind") for name in KEYS}
    typed = _with_fields(df.select(*kept)).withColumn("_ts_kind", _kind(value["ts"]))
    timed = typed.withColumn("_ts", _timestamp(value["ts"], kind["ts"]))
    reason = (
        F.when(F.col("body").isNull(), F.lit(MISSING_BODY))
        .when(F.col("_fields").isNull(), F.lit(MALFORMED))
        .when(_falsy(value["ts"], kind["ts"]) | value["voltage"].isNull() | value["soc"].isNull(), F.lit(MISSING_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(INVALID_TS))
    )
    # A filter on these columns can't move below ``inline``, where it would parse each body again. The numbers are converted
    # above it: only in rows that pass the filter, and only those that are asked for.
    judged = F.struct(reason.alias("reject_reason"), F.col("_ts").alias("ts"), "_fields")
    numbers = [name for name in KEYS if name != "ts"]
    found = timed.select(*kept, F.inline(F.array(judged))).withColumns({f"_{name}_kind": _kind(value[name]) for name in numbers})
    number = {name: _number(value[name], kind[name]) for name in numbers}
    number["temperature"] = F.when(~_falsy(value["temperature"], kind["temperature"]), number["temperature"])
    return found.select(*kept, "reject_reason", "ts", *[n.alias(name) for name, n in number.items()])


def split_payloads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and normalise: (accepted telemetry rows without the flag, rejected rows)."""
    return _by_outcome(parse_payloads(df))


def _by_outcome(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = parsed.filter(F.col("reject_reason").isNull()).select(
        "device_id", "seq", "ts", "voltage", "soc", "temperature", "current_ma"
    )
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "device_id", "seq", "received_at", "body", "reject_reason"
    )
    return accepted, rejected


def to_stored(accepted: DataFrame, *, threshold: float = 0.05, seq_chunk_size: int = 65536) -> DataFrame:
    """Flag charging by the server rule over accepted rows and shape them as the stored table."""
    return as_stored(charging_flag(accepted, threshold=threshold, seq_chunk_size=seq_chunk_size))


def as_stored(flagged: DataFrame) -> DataFrame:
    """Flagged rows in the columns of the stored table; those that no upload fills are null."""
    return flagged.select(
        *[
            F.col(f.name) if f.name in flagged.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in INGESTED.fields
        ]
    )


def ingest(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Batch ingest of uploads: (stored rows with ``is_charging``, rejected rows with reason)."""
    # Several branches read the parsed rows, so each body is parsed once. Only refused ones are kept.
    refused_body = F.when(F.col("reject_reason").isNotNull(), F.col("body"))
    accepted, rejected = _by_outcome(reuse(parse_payloads(df).withColumn("body", refused_body)))
    return to_stored(accepted, **kwargs), rejected
