"""Message codecs: UTF-8 JSON payloads in, keyed JSON messages out.

Decoding is strict and never raises: a payload that is not valid UTF-8 or not
exactly one JSON object yields NULL for every field, and a field of the wrong
JSON type (a quoted number, a fraction, an exponent, null) yields NULL for that
field alone. Parsing uses Spark's VARIANT type, so the JSON type of every value
is known without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Message timestamps are zone-less local times to the second, with a literal T.


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: str | Column) -> Column:
    """Bytes to text; NULL when the bytes are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowComments": "false",
               "allowUnquotedFieldNames": "false", "mode": "PERMISSIVE"}


def _in_array(text: Column, fields: list[str]) -> Column:
    """`text` parsed as the content of a JSON array of objects, with VARIANT values for `fields`."""
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">>"
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, STRICT_JSON)


def payload_fields(text: Column, fields: list[str], parsed: Column | None = None) -> Column:
    """Struct of VARIANT values for `fields` of the single JSON object in `text`, or NULL.

    The text is parsed inside a JSON array, so content after the object (a
    second value, a stray bracket) fails the parse instead of being ignored;
    the array must hold exactly one object and the text must end with it.
    Values keep their JSON type; other fields are skipped unparsed. A text that closes
    the array itself is caught by a second parse, as the value of an object's field;
    only texts with a bracket after a brace need it.

    The array is looked at twice. `parsed` may name a column that holds it, so that
    it is not parsed for each look.
    """
    parsed = _in_array(text, fields) if parsed is None else parsed
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<v: variant>", STRICT_JSON)
    whole = F.when(text.rlike(r"\}\s*\]"), wrapped.getField("v").isNotNull()).otherwise(True)
    return F.when((F.size(parsed) == 1) & text.rlike(r"\}\s*$") & whole, F.get(parsed, 0))


def _parse_once(df: DataFrame, value: str, fields: list[str], keep: list[str]) -> DataFrame:
    """`keep` columns, `_absent` (there is no value) and `_obj` (see `payload_fields`).

    The text, its parse and the checks are successive projections: the optimizer keeps
    them apart because the parse is not cheap to repeat.
    """
    text = df.select(*keep, F.col(value).isNull().alias("_absent"), decode_utf8(value).alias("_text"))
    parsed = text.select("*", _in_array(F.col("_text"), fields).alias("_array"))
    # The always-true guard on spark_partition_id() is non-deterministic to the
    # optimizer, so a filter on a decoded field (patient_id IS NOT NULL, often
    # inferred from a join) stays above this projection instead of being pushed
    # below it, which would parse every payload twice and, below a repartition,
    # in the scan's tasks.
    obj = F.when(F.spark_partition_id() >= 0, payload_fields(F.col("_text"), fields, F.col("_array")))
    return parsed.select(*keep, "_absent", obj.alias("_obj"))


def decode_payload(df: DataFrame, value: str, fields: dict[str, str], keep: list[str],
                   fail_fast: bool = False) -> DataFrame:
    """`keep` columns plus the typed payload `fields`, parsing each payload once.

    By default a bad payload gives NULL fields. With `fail_fast`, a payload
    that is present but not valid UTF-8 or not exactly one JSON object stops
    the job with an error instead (a NULL payload still gives NULL fields).

    Typing the values and reading them are projections of their own too, so that
    each value is read once.
    """
    names = list(fields)
    parsed = _parse_once(df, value, names, keep)
    if fail_fast:
        parsed = parsed.withColumn("_obj", F.when(F.col("_absent") | F.col("_obj").isNotNull(), F.col("_obj")).otherwise(
            F.raise_error(F.lit("message value is not valid UTF-8 or not exactly one JSON object"))))
    read = []
    for name, kind in fields.items():
        v, t = F.col(f"_obj.{name}"), F.schema_of_variant(F.col(f"_obj.{name}"))
        wanted, read_as = ("STRING", "string") if kind == "string" else ("BIGINT", "bigint")
        read.append(F.when(t == wanted, F.variant_get(v, "$", read_as)).alias(f"_v_{name}"))
    out = []
    for name, kind in fields.items():
        v = F.col(f"_v_{name}")
        out.append((v if kind == "string" else F.when(v.between(INT32_MIN, INT32_MAX), v.cast("int"))).alias(name))
    return parsed.select(*keep, *read).select(*keep, *out)


def payload_problems(df: DataFrame, value: str, keep: list[str], id_field: str = "patient_id") -> DataFrame:
    """`keep` columns plus `reason`: why a message cannot be rated, or NULL when it can.

    'null_value' for a NULL value, 'bad_json' when the value is not valid UTF-8
    or not exactly one JSON object, 'no_patient_id' when the id is not a string.
    Each payload is parsed once, below any filter on `reason` (see `_parse_once`).
    """
    parsed = _parse_once(df, value, [id_field], keep)
    id_type = F.schema_of_variant(F.col(f"_obj.{id_field}"))
    reason = (F.when(F.col("_absent"), F.lit("null_value"))
              .when(F.col("_obj").isNull(), F.lit("bad_json"))
              .when(F.coalesce(id_type, F.lit("")) != "STRING", F.lit("no_patient_id")))
    return parsed.select(*keep, reason.alias("reason"))


def format_event_time(ts: str | Column) -> Column:
    """A timestamp as message text, `yyyy-MM-ddTHH:mm:ss`.

    The text is cut from the value itself: formatting functions would move a
    zone-less time that the session's zone skips in spring.
    """
    return F.replace(F.substring(_col(ts).cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def encode_utf8(text: str | Column) -> Column:
    """Text to UTF-8 bytes, NULL kept."""
    return F.encode(_col(text), "UTF-8")


def encode_json(*cols: Column) -> Column:
    """UTF-8 bytes of one JSON object holding `cols`, NULLs written as JSON null."""
    return encode_utf8(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))
