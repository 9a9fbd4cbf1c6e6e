"""Parsing live trade payloads with Spark's VARIANT functions.

A payload is JSON text in one of three shapes, chosen by which top-level key
is present (no fall-through to a later shape):

1. ``{"symbol", "price", "quantity", "trade_time"[, "trade_id"]}``
2. ``{"data": {"s", "p", "q", "T", "t", ...}, ...}`` (an exchange message)
3. the inner object of shape 2 alone

Reasons for rejecting a payload, checked in this order:

* ``not_json``: NULL, empty, invalid, duplicate keys, or not a JSON object;
* ``missing_field``: symbol, price, quantity or time absent or JSON null;
* ``bad_number``: price or quantity not a finite number or numeric string,
  time not an integer or digit string.

Variant paths are case-sensitive, so ``t`` (trade id) and ``T`` (time) stay
apart, and numbers sent as strings are read without a schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import DIGITS_TEXT, NUMERIC_TEXT, col, is_finite, keep_rows

def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _present(field: Column) -> Column:
    """Key present with a non-null JSON value."""
    return field.isNotNull() & ~F.is_variant_null(field)


def text_value(field: Column) -> Column:
    """A scalar JSON value as text (strings without quotes)."""
    return F.try_variant_get(field, "$", "string")


# Shape 1 names its fields; shapes 2 and 3 use the exchange's one-letter keys
# on the ``data`` member or on the message itself.
_NAMED = ["symbol", "price", "quantity", "trade_time", "trade_id"]
_LETTERS = ["s", "p", "q", "T", "t"]
_SLOTS = ["sym", "price", "qty", "time", "id"]


def _is_text(field: Column) -> Column:
    """The JSON value is a string (its JSON form starts with a quote)."""
    return F.to_json(field).startswith('"')


def _number_from_text(text: Column) -> Column:
    """A finite double from the text of a JSON number or of a numeric string."""
    raw = F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    return F.when(is_finite(raw), raw)


def _integer_from_text(text: Column, is_text: Column, allow_text: bool = True) -> Column:
    """A long from a JSON integer, or from a digit string when ``allow_text``."""
    number = ~is_text & text.rlike(r"^-?[0-9]+$")
    if allow_text:
        number = number | (is_text & text.rlike(DIGITS_TEXT))
    return F.when(number, text.try_cast("bigint"))


# Text that can only parse to a JSON object.
_OBJECT_TEXT = r"^\s*\{"


# Every top-level key any shape reads, in one struct read of the parsed
# payload, all as text (an object or array reads as its JSON text).  Struct
# fields match keys case-sensitively, so ``t`` and ``T`` stay apart; the cast
# renames them because column resolution by name ignores case.
_TOP = "struct<symbol:string, price:string, quantity:string, trade_time:string, trade_id:string, s:string, p:string, q:string, T:string, t:string>"
_TOP_NAMED = "struct<symbol:string, price:string, quantity:string, trade_time:string, trade_id:string, s:string, p:string, q:string, time_T:string, id_t:string>"
_INNER = "struct<s:string, p:string, q:string, T:string, t:string>"
_INNER_NAMED = "struct<s:string, p:string, q:string, time_T:string, id_t:string>"


def _has_key(payload: Column, v: Column, key: str) -> Column:
    """Top-level ``key`` is present, JSON null included.

    Text without the quoted key and without any escape cannot hold it, so the
    exact (and dearer) variant lookup only runs on the rest.
    """
    maybe = (F.instr(payload, f'"{key}"') > 0) | (F.instr(payload, "\\") > 0)
    return F.when(maybe, _get(v, f"$.{key}").isNotNull()).otherwise(F.lit(False))


def _with_object(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_v``, the text as a VARIANT if it is one JSON object and nothing else.

    The parser stops at the end of the first value, so text after it would go
    unseen.  The text is therefore parsed as the first of two elements of a
    list, the second being the text's own hash: both must be found, and no third.
    """
    mark, listed = F.xxhash64(text), F.col("_list")
    whole = (F.try_variant_get(listed, "$[1]", "bigint") == mark) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    staged = df.withColumn("_list", F.when(text.rlike(_OBJECT_TEXT), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))))
    return staged.withColumn("_v", F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))).drop("_list")


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``shape, symbol, price, quantity, trade_time, trade_id, reason`` parsed from ``payload``.

    Accepted payloads have ``reason`` NULL and the five trade fields filled;
    rejected ones have ``reason`` set and those five NULL.  The payload is
    parsed once and read once into a struct of text fields for the keys any
    shape uses (once more for ``data`` in the wrapped shape).  Numbers are
    checked on that text, which covers JSON numbers and numeric strings
    alike; a value's JSON type is only looked up where it changes the answer
    (a time starting with '-', an id reading as zero or false).
    """
    text_in = F.col(payload)
    v = F.col("_v")
    staged = _with_object(df, text_in)
    staged = staged.withColumn("_top", F.try_variant_get(v, "$", _TOP).cast(_TOP_NAMED))
    top = F.col("_top")
    staged = staged.withColumn(
        "_shape",
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(top["symbol"].isNotNull() | _has_key(text_in, v, "symbol"), F.lit(1))
        .when(_has_key(text_in, v, "data"), F.lit(2))
        .otherwise(F.lit(3)),
    )
    shape = F.col("_shape")
    staged = staged.withColumn("_in", F.when(shape == 2, F.try_variant_get(v, "$.data", _INNER).cast(_INNER_NAMED)))
    inner = F.col("_in")

    def pick(named: str, letter: str) -> Column:
        return F.when(shape == 1, top[named]).when(shape == 2, inner[letter]).when(shape == 3, top[letter])

    def field_path(named: str, letter: str) -> Column:
        """The field itself, for the rare cases that need its JSON type."""
        return (
            F.when(shape == 1, _get(v, f"$.{named}"))
            .when(shape == 2, _get(v, f"$.data.{letter}"))
            .when(shape == 3, _get(v, f"$.{letter}"))
        )

    staged = staged.select(
        "*",
        pick("symbol", "s").alias("_sym_s"),
        pick("price", "p").alias("_price_s"),
        pick("quantity", "q").alias("_qty_s"),
        pick("trade_time", "time_T").alias("_time_s"),
        pick("trade_id", "id_t").alias("_id_s"),
    ).drop("_top", "_in")

    def c(name: str) -> Column:
        return F.col(name)

    time_text = c("_time_s")
    id_text = c("_id_s")
    # -5 is an integer, "-5" is not digits.
    negative = time_text.rlike(r"^-[0-9]+\z")
    time_ok = time_text.rlike(DIGITS_TEXT) | F.when(negative, ~_is_text(field_path("trade_time", "T"))).otherwise(F.lit(False))
    # Ids that read as zero, false or an empty list or object are falsy unless they are JSON strings.
    zero_like = (id_text.rlike(NUMERIC_TEXT) & (id_text.try_cast("double") == 0)) | id_text.isin("false", "[]", "{}")
    id_falsy = (
        id_text.isNull()
        | (id_text == "")
        | F.when(zero_like, ~_is_text(field_path("trade_id", "t"))).otherwise(F.lit(False))
    )
    staged = staged.select(
        "*",
        _number_from_text(c("_price_s")).alias("_p"),
        _number_from_text(c("_qty_s")).alias("_q"),
        F.when(time_ok, time_text.try_cast("bigint")).alias("_tm"),
        F.when(shape == 1, F.when(~id_falsy, id_text)).otherwise(id_text).alias("_tid"),
    ).drop("_v")
    missing = c("_sym_s").isNull() | c("_price_s").isNull() | c("_qty_s").isNull() | time_text.isNull()
    staged = staged.withColumn(
        "reason",
        F.when(shape.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(c("_p").isNull() | c("_q").isNull() | c("_tm").isNull(), F.lit("bad_number")),
    )
    ok = c("reason").isNull()
    return staged.select(
        *df.columns,
        shape.alias("shape"),
        F.when(ok, c("_sym_s")).alias("symbol"),
        F.when(ok, c("_p")).alias("price"),
        F.when(ok, c("_q")).alias("quantity"),
        F.when(ok, c("_tm")).alias("trade_time"),
        F.when(ok, c("_tid")).alias("trade_id"),
        "reason",
    )


def parse_exchange_messages(df: DataFrame, payload: str = "payload", time_as_text: bool = True) -> DataFrame:
    """Keep rows whose payload is a wrapped exchange message and add its typed fields.

    The message must be a JSON object whose ``data`` member is an object with
    non-null ``s``, ``p``, ``q`` and ``T``; other top-level keys are ignored.
    Adds ``symbol, price, quantity, trade_time``; rows that do not fit are
    dropped.  With ``time_as_text`` false, ``T`` must be a JSON integer.
    """
    text_in = F.col(payload)
    staged = _with_object(df, text_in)
    staged = staged.withColumn("_d", _get(F.col("_v"), "$.data"))
    d = F.col("_d")
    staged = staged.select("*", *[_get(d, f"$.{k}").alias(f"_{k}") for k in ("s", "p", "q", "T")])
    staged = staged.select(
        "*",
        text_value(F.col("_s")).alias("_symbol"),
        _number_from_text(text_value(F.col("_p"))).alias("_price"),
        _number_from_text(text_value(F.col("_q"))).alias("_quantity"),
        _integer_from_text(text_value(F.col("_T")), _is_text(F.col("_T")), allow_text=time_as_text).alias("_trade_time"),
    )
    ok = (
        _present(F.col("_s")) & _present(F.col("_p")) & _present(F.col("_q")) & _present(F.col("_T"))
        & F.col("_symbol").isNotNull() & F.col("_price").isNotNull()
        & F.col("_quantity").isNotNull() & F.col("_trade_time").isNotNull()
    )
    return keep_rows(staged, ok).select(
        *df.columns,
        F.col("_symbol").alias("symbol"),
        F.col("_price").alias("price"),
        F.col("_quantity").alias("quantity"),
        F.col("_trade_time").alias("trade_time"),
    )


def base64_reason(data: str | Column) -> Column:
    """'bad_base64' unless the text is standard padded base64, 'bad_utf8' unless it decodes to UTF-8."""
    d = col(data)
    valid_b64 = d.isNotNull() & d.rlike(r"^[A-Za-z0-9+/]*={0,2}\z") & (F.length(d) % 4 == 0)
    text = F.unbase64(d).cast("string")
    return F.when(~F.coalesce(valid_b64, F.lit(False)), F.lit("bad_base64")).when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
