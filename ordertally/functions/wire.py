"""Wire-format helpers: read JSON order payloads field by field, and write them back.

Parsing goes through Spark's VARIANT type, which keeps the JSON type of every
value (string, integer, boolean, null, ...). That lets the decoding rules tell
the string "1250" from the integer 1250 and reject 12.5 or 1e3 without any
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.timecols import format_wire_time

# Optional minus sign and ASCII digits, the accepted integer text form.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Flag texts accepted as booleans.
TRUE_TEXTS = ("True", "true")
FALSE_TEXTS = ("False", "false")


def utf8_text(value: Column) -> Column:
    """BINARY payload as text; NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def utf8_text_lenient(value: Column) -> Column:
    """BINARY payload as text, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# A JSON object without inner objects, lists or braces: nothing can follow it unnoticed.
FLAT_OBJECT = r"^\s*\{[^{}\[\]]*\}\s*\z"


def keep_last_fields(spark: SparkSession) -> None:
    """Let JSON objects repeat a field name in this session; the last value holds, as in most JSON readers.

    Spark's VARIANT parser otherwise rejects the whole object.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """VARIANT of a text that holds exactly one JSON value, else NULL.

    Spark's parser ignores whatever follows the first value. A flat object
    leaves no room for more, so it is parsed once. No other text but a single
    value is valid both as the only element of an array and as the only member
    of an object.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.when(element.isNotNull() & member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))
    return F.when(text.rlike(FLAT_OBJECT), F.try_parse_json(text)).otherwise(single)


def parse_object(text: Column) -> Column:
    """VARIANT of a text that holds exactly one JSON object, else NULL."""
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), parse_document(text))


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


def field(doc: Column, name: str) -> Column:
    """Sub-VARIANT of a top-level field; SQL NULL when absent, VARIANT null when JSON null."""
    return F.try_variant_get(doc, _path(name), "variant")


def json_type(var: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, BOOLEAN, VOID, DECIMAL(p,s), DOUBLE, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(var)


def json_kind(var: Column) -> Column:
    """Coarse JSON type: string, number, boolean, null or other (objects and arrays)."""
    t = json_type(var)
    return (
        F.when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def field_text(doc: Column, name: str) -> Column:
    """A top-level field as text: strings as they are, numbers and booleans as their JSON text.

    NULL when the field is absent or JSON null. Integers print as plain
    decimal digits and other numbers with a point or exponent, so integer
    checks on this text accept exactly JSON integers and digit strings.
    """
    return F.try_variant_get(doc, _path(name), "string")


def integer_field(doc: Column, name: str) -> Column:
    """BIGINT of a field that holds a JSON integer or a string of digits, else NULL ('1250.0' is neither)."""
    kind = json_type(field(doc, name))
    return F.when((kind == "STRING") | kind.isin(*_INTEGER_TYPES), integer_text_value(field_text(doc, name)))


def integer_text_value(text: Column) -> Column:
    """BIGINT of an optional '-' and ASCII digits that fits 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def flag_text_value(text: Column) -> Column:
    """TRUE for 'True'/'true', FALSE for 'False'/'false' (JSON booleans print as 'true'/'false')."""
    return F.when(text.isin(*TRUE_TEXTS), F.lit(True)).when(text.isin(*FALSE_TEXTS), F.lit(False))


def id_value(f: Column, text: Column) -> Column:
    """Order id text: a JSON string kept exactly, or a JSON integer as decimal text; else NULL.

    ``text`` is the id as written. It is read only for numbers beyond 64 bits, to tell a long integer from other numbers.
    """
    t = json_type(f)
    return F.when((t == "STRING") | t.isin(*_INTEGER_TYPES), F.try_variant_get(f, "$", "string")).when(
        (t.startswith("DECIMAL") | (t == "DOUBLE")) & text.rlike(INTEGER_TEXT), text
    )


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that later filters and projections read instead of evaluating them again."""
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def whole_number_value(f: Column) -> Column:
    """A JSON number or numeric string holding a whole value ('1234.0' gives 1234), as BIGINT."""
    t = json_type(f)
    numeric = (t == "STRING") | t.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z")
    return F.when(numeric, whole_number_text(F.try_variant_get(f, "$", "string")))


def whole_number_text(text: Column) -> Column:
    """BIGINT of a decimal text that holds a whole value ('17', '1234.0', '1e3'), else NULL. Exact for any number of digits."""
    text = F.trim(text)
    part = lambda k: F.regexp_extract(text, r"^[+-]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z", k)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_extract(digits, r"^0*([0-9]*?)0*\z", 1)
    # The value is the significant digits times this power of ten.
    exponent = F.when(part(3) == "", 0).otherwise(part(3).try_cast("int"))
    power = exponent - F.length(part(2)) + F.length(F.regexp_extract(digits, r"0*\z", 0))
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, significant, F.repeat(F.lit("0"), power)).try_cast("bigint")
    number = text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z")
    return F.when(number, F.when(significant == "", F.lit(0).cast("bigint")).when(power.between(0, 18), whole))


# JSON string escapes for control characters, as a compact JSON encoder writes them.
_SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def json_quote(text: Column) -> Column:
    """JSON string literal of a text, ASCII only: non-ASCII and control characters become \\uXXXX.

    Plain printable ASCII (the usual case) is wrapped as is; anything else is
    escaped character by character with higher-order functions, still in the JVM.
    """
    plain = text.rlike(r"^[\x20\x21\x23-\x5b\x5d-\x7e]*\z")

    def escape(ch: Column) -> Column:
        cp = F.ascii(ch)
        expr = None
        for raw, esc in _SHORT_ESCAPES.items():
            expr = (F.when(ch == raw, F.lit(esc)) if expr is None else expr.when(ch == raw, F.lit(esc)))
        hi = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
        lo = F.lit(0xDC00) + F.pmod(cp - F.lit(0x10000), F.lit(0x400))
        return (
            expr.when((cp >= 0x20) & (cp <= 0x7E), ch)
            .when(cp > 0xFFFF, F.format_string("\\u%04x\\u%04x", hi, lo))
            .otherwise(F.format_string("\\u%04x", cp))
        )

    escaped = F.array_join(F.transform(F.split(text, ""), escape), "")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit('"'), F.when(plain, text).otherwise(escaped), F.lit('"'))
    )


def json_value_or_null(json_text: Column) -> Column:
    """The JSON text, or the literal null when the value is NULL."""
    return F.coalesce(json_text, F.lit("null"))


def order_payload(id_text: Column, revenue: Column, counted: Column, event_time: Column) -> Column:
    """Wire message text of an order: every field a JSON string, the flag capitalised.

    Layout: {"id": "42", "revenue": "1250", "revenue_counted": "True", "timestamp": "2026-03-02 10:00:07"}
    A NULL value is written as JSON null.
    """
    flag_text = F.when(counted, F.lit("True")).when(~counted, F.lit("False"))
    return F.concat(
        F.lit('{"id": '), json_value_or_null(json_quote(id_text)),
        F.lit(', "revenue": '), json_value_or_null(json_quote(revenue.cast("string"))),
        F.lit(', "revenue_counted": '), json_value_or_null(json_quote(flag_text)),
        F.lit(', "timestamp": '), json_value_or_null(json_quote(format_wire_time(event_time))),
        F.lit("}"),
    )


def typed_order_payload(id_text: Column, revenue: Column, counted: Column, event_time: Column) -> Column:
    """Order as JSON with typed fields: id a string, revenue an integer, the flag a boolean."""
    return F.concat(
        F.lit('{"id": '), json_value_or_null(json_quote(id_text)),
        F.lit(', "revenue": '), json_value_or_null(revenue.cast("string")),
        F.lit(', "revenue_counted": '), json_value_or_null(F.when(counted, F.lit("true")).when(~counted, F.lit("false"))),
        F.lit(', "timestamp": '), json_value_or_null(json_quote(format_wire_time(event_time))),
        F.lit("}"),
    )


def totals_payload(total_orders: Column, total_revenue: Column) -> Column:
    """{"total_revenue": R, "total_orders": N} with JSON integers."""
    return F.concat(
        F.lit('{"total_revenue": '), json_value_or_null(total_revenue.cast("string")),
        F.lit(', "total_orders": '), json_value_or_null(total_orders.cast("string")),
        F.lit("}"),
    )


def batch_revenue_payload(batch_start_text: Column, counted: Column, revenue: Column) -> Column:
    """{"batch_start": "YYYY-MM-DD HH:MM:SS", "revenue_counted": true, "revenue": 123}."""
    return F.concat(
        F.lit('{"batch_start": '), json_value_or_null(json_quote(batch_start_text)),
        F.lit(', "revenue_counted": '), json_value_or_null(F.when(counted, F.lit("true")).when(~counted, F.lit("false"))),
        F.lit(', "revenue": '), json_value_or_null(revenue.cast("string")),
        F.lit("}"),
    )
