"""Expressions over sensor readings and reading lines.

A reading line is ``id,timestamp,temperature``. The strict grammar below is the
one every parser in this package applies:

- the line is split on every ``,`` with no quoting; trailing empty fields are
  dropped (so a line of only commas has no fields and an empty line has one
  empty field); at least three fields must remain;
- field 2 is an optional ``+``/``-`` and ASCII digits, within signed 64 bits;
- field 3, trimmed of characters up to U+0020 at both ends, is an optionally
  signed ``NaN``, ``Infinity`` or decimal number (digits with an optional
  fraction, or a fraction alone, then an optional exponent);
- field 1 is the id exactly as written; fields after the third are ignored.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-regex patterns of the grammar. ``\z`` anchors at the true end of input;
# ``$`` would also match before a final line terminator such as '\r'.
LONG_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
TRAILING_COMMAS = r",+\z"

# Type name and field labels of the record text form of a reading.
RECORD_TYPE_NAME = "SensorReadingEntity"

# Status labels of the alarm records: high-temperature alarm and normal.
ALARM_LABEL = "高温报警"
NORMAL_LABEL = "正常"

DEFAULT_THRESHOLD = 30.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Comma fields of a line with trailing empty fields dropped.

    ``'a,,b,,'`` gives ``['a', '', 'b']``, ``',,'`` gives ``[]`` and ``''``
    gives ``['']``.
    """
    v = _col(value)
    stripped = F.regexp_replace(v, TRAILING_COMMAS, "")
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def parse_reading_line(value: Column | str) -> Column:
    """Parse a line into ``struct<valid, id, timestamp, temperature>``.

    ``valid`` is never null for a non-null line; the typed fields are null when
    the line is invalid.
    """
    fields = split_fields(value)
    f1 = F.get(fields, 0)
    f2 = F.get(fields, 1)
    f3 = F.regexp_replace(F.get(fields, 2), EDGE_CONTROL, "")
    ts = F.when(f2.rlike(LONG_TEXT), f2.try_cast("bigint"))
    temp = F.when(f3.rlike(DOUBLE_TEXT), f3.try_cast("double"))
    valid = (F.size(fields) >= 3) & ts.isNotNull() & temp.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, f1).alias("id"),
        F.when(valid, ts).alias("timestamp"),
        F.when(valid, temp).alias("temperature"),
    )


def with_parsed_reading(df, value: str = "value", prefix: str = "_p_"):
    """Add ``{prefix}valid, {prefix}id, {prefix}timestamp, {prefix}temperature`` to ``df``.

    Staged projections: every later step refers to the earlier columns instead
    of repeating their expressions, which keeps plans and generated code small
    where the typed fields are used many times (as in the record text).
    """
    fields = split_fields(value)
    f3 = F.regexp_replace(F.get(F.col(f"{prefix}fields"), 2), EDGE_CONTROL, "")
    f2 = F.get(F.col(f"{prefix}fields"), 1)
    staged = (df.withColumn(f"{prefix}fields", fields)
              .withColumn(f"{prefix}ts", F.when(f2.rlike(LONG_TEXT), f2.try_cast("bigint")))
              .withColumn(f"{prefix}f3", f3))
    temp = F.col(f"{prefix}f3")
    staged = staged.withColumn(f"{prefix}t", F.when(temp.rlike(DOUBLE_TEXT), temp.try_cast("double")))
    valid = F.coalesce((F.size(F.col(f"{prefix}fields")) >= 3) & F.col(f"{prefix}ts").isNotNull()
                       & F.col(f"{prefix}t").isNotNull(), F.lit(False))
    staged = staged.withColumn(f"{prefix}valid", valid)
    ok = F.col(f"{prefix}valid")
    return (staged.withColumn(f"{prefix}id", F.when(ok, F.get(F.col(f"{prefix}fields"), 0)))
            .withColumn(f"{prefix}timestamp", F.when(ok, F.col(f"{prefix}ts")))
            .withColumn(f"{prefix}temperature", F.when(ok, F.col(f"{prefix}t")))
            .drop(f"{prefix}fields", f"{prefix}ts", f"{prefix}f3", f"{prefix}t"))


def fence_flag(df, flag: str, out: str = "_ok"):
    """Copy boolean column ``flag`` to ``out`` behind a one-element explode.

    Filters on ``out`` cannot be pushed below the explode, so the projections
    that compute ``flag`` run once per row instead of being inlined, with all
    their string work, into the filter and again into the projection.
    """
    return df.select("*", F.explode(F.array(F.col(flag))).alias(out))


def is_high(temperature: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True when the temperature is above the threshold and not NaN.

    Exactly the threshold, NaN and null are all low (never null).
    """
    t = _col(temperature)
    return F.coalesce((t > F.lit(threshold)) & ~F.isnan(t), F.lit(False))


def route(temperature: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``'high'`` or ``'low'`` by :func:`is_high`."""
    return F.when(is_high(temperature, threshold), F.lit("high")).otherwise(F.lit("low"))


def _shortest_double_text(x: Column) -> Column:
    """Shortest round-trip digits of a finite, non-zero double in Java layout.

    Formats with 1 to 17 significant digits and keeps the first that parses
    back to the same value, then lays the digits out as ``Double.toString``
    does. Written as one higher-order expression to keep generated code small.
    """
    cands = F.transform(F.sequence(F.lit(0), F.lit(16)),
                        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    chosen = F.element_at(F.filter(cands, lambda s: s.try_cast("double") == x), 1)
    mant = F.regexp_replace(F.regexp_extract(chosen, r"^-?([0-9.]+)e", 1), r"\.", "")
    exp = F.regexp_extract(chosen, r"e([+-][0-9]+)$", 1).cast("int")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    ax = F.abs(x)
    int_part = F.rpad(mant, exp + 1, "0")
    frac_part = F.when(F.length(mant) > exp + 1, mant.substr(exp + 2, F.lit(10_000)))
    plain_nonneg_exp = F.concat(int_part, F.lit("."), F.coalesce(frac_part, F.lit("0")))
    plain_neg_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), mant)
    rest = F.substring(mant, 2, 10_000)
    sci = F.concat(F.substring(mant, 1, 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest),
                   F.lit("E"), exp.cast("string"))
    body = (F.when((ax >= 1e-3) & (ax < 1e7) & (exp >= 0), plain_nonneg_exp)
            .when((ax >= 1e-3) & (ax < 1e7), plain_neg_exp)
            .otherwise(sci))
    return F.concat(sign, body)


def java_double_text(temperature: Column | str) -> Column:
    """A double as Java prints it, with shortest round-trip digits.

    At least one fractional digit; E notation when ``|x| < 1e-3`` or
    ``|x| >= 1e7``: ``30.0``, ``1.0E7``, ``NaN``, ``-Infinity``. Spark's cast
    already has this layout; the digit search only runs for the rare values
    whose cast carries 16 or more digits, where the cast may not be shortest.
    """
    x = _col(temperature)
    base = x.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_extract(base, r"^-?([0-9.]+)", 1), r"\.", ""))
    return F.when(x.isNull(), F.lit(None)).when(digits >= 16, _shortest_double_text(x)).otherwise(base)


def record_text(id_col: Column | str, timestamp: Column | str, temperature: Column | str,
                type_name: str = RECORD_TYPE_NAME) -> Column:
    """The record text form ``Type(id=I, timestamp=T, temperature=D)``."""
    return F.concat(F.lit(f"{type_name}(id="), _col(id_col),
                    F.lit(", timestamp="), _col(timestamp).cast("string"),
                    F.lit(", temperature="), java_double_text(temperature), F.lit(")"))


def json_number(x: Column | str) -> Column:
    """JSON text of a double: a number, ``null``, or a quoted ``NaN``/``Infinity``."""
    c = _col(x)
    return (F.when(c.isNull(), F.lit("null"))
            .when(F.isnan(c), F.lit('"NaN"'))
            .when(c == float("inf"), F.lit('"Infinity"'))
            .when(c == float("-inf"), F.lit('"-Infinity"'))
            .otherwise(c.cast("string")))


def reading_json(id_col: Column | str, timestamp: Column | str, temperature: Column | str) -> Column:
    """``{"id":..,"timestamp":..,"temperature":..}`` with nulls kept as JSON null."""
    head = F.to_json(F.struct(_col(id_col).alias("id"), _col(timestamp).cast("long").alias("timestamp")),
                     {"ignoreNullFields": "false"})
    return F.concat(head.substr(F.lit(1), F.length(head) - 1),
                    F.lit(',"temperature":'), json_number(temperature), F.lit("}"))


def utf8_text(value: Column | str) -> Column:
    """Binary payload as text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """Whether a binary payload is valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def sensor_key(id_col: Column | str) -> Column:
    """One key for all spellings of a sensor's id: compatibility characters folded, outer blanks cut, lower case."""
    @F.pandas_udf("string")
    def key(ids: pd.Series) -> pd.Series:
        known = {i: unicodedata.normalize("NFKC", i).strip(" ").lower() for i in ids.dropna().unique()}
        return pd.Series([known.get(i) for i in ids], dtype=object)

    return key(_col(id_col))
