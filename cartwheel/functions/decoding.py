"""Permissive decoding of topic messages into typed rows.

A message value is UTF-8 JSON. Decoding never fails a job: a value that is
not one JSON object decodes to nulls, and a field that is missing, null or of
the wrong type nulls only that field. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.times import parse_iso_timestamp

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# The reader fills this column whenever a record did not parse cleanly.
_CORRUPT = "_corrupt_record"
_GUARDED_OPTIONS = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
# Tokens the lenient JSON reader accepts but a strict scan rejects.
_LENIENT_TOKENS = "NaN|Infinity|INF"

# Purchases are read with TimeStamp as text first, then parsed by the strict ISO rule.
_PURCHASE_WIRE = T.StructType(
    [
        T.StructField(f.name, T.StringType()) if f.name == "TimeStamp" else f
        for f in schemas.PURCHASE.fields
    ]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_EVENT_WIRE = T.StructType(schemas.EVENT.fields + [T.StructField(_CORRUPT, T.StringType())])


def message_text(value: Column) -> Column:
    """Binary message value as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def single_value(text: Column) -> Column:
    """The text if it holds exactly one JSON value, else null.

    The JSON reader stops after the first value and never sees what follows.
    As an element of an array with a hash of the text behind it, the value has
    to end where the text does.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), "array<string>", _JSON_OPTIONS)
    return F.when((F.size(sealed) == 2) & (F.get(sealed, F.lit(1)) == seal), text)


# Raw readings used for the second look: field texts exactly as the reader sees them.
_RAW_PURCHASE = "struct<TotalPrice:string,Products:array<string>>"
_RAW_AMOUNTS = "struct<Products:array<struct<ItemPrice:string,ItemDiscount:string>>>"


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (not an array, scalar, or truncated text).

    A scan of the top-level keys settles almost every record. That scan is
    stricter than the JSON reader about bare NaN and Infinity tokens only, so
    texts holding those are settled by a full lenient parse instead.
    """
    strict = F.json_object_keys(text).isNotNull()
    lenient = text.rlike(_LENIENT_TOKENS) & F.from_json(text, "map<string,string>", _JSON_OPTIONS).isNotNull()
    return F.coalesce(strict | lenient, F.lit(False))


def _parsed_object(text: Column, wire: Column) -> Column:
    """True when ``wire`` (a guarded reading of ``text``) comes from one JSON object.

    A clean parse is an object; only records the reader flagged (a wrong
    field type, truncation, a non-object) are checked again. Truncated text
    can otherwise leave the fields read before the break.
    """
    return wire.isNotNull() & (wire[_CORRUPT].isNull() | is_json_object(text))


def decode_purchase(text: Column) -> Column:
    """Purchase struct from JSON text; every field is null when the text is not one JSON object.

    Text fields take a JSON string, or the JSON text of another value;
    doubles take a finite number or the bare token NaN (a quoted number is null);
    ItemCount takes an integer within 32 bits; TimeStamp takes ISO-8601 text
    (UTC when no offset). Products keeps one element per entry: an entry
    that is not an object is a null element.

    Clean records are parsed once. Rare cases get a second look, only on the
    rows that need it: records the reader flagged are checked to be one JSON
    object; a Products list the reader dropped whole because an entry is not
    an object is rebuilt from the raw entry texts; NaN or infinite amounts,
    which the reader also takes from quoted strings, are checked against the
    raw field text.
    """
    wire = F.from_json(text, _PURCHASE_WIRE, _GUARDED_OPTIONS)
    raw = F.from_json(text, _RAW_PURCHASE, _JSON_OPTIONS)
    total = wire["TotalPrice"]
    total = _amount(total, raw["TotalPrice"])
    products = wire["Products"]
    needs_look = products.isNull() | F.exists(
        products, lambda p: _special(p["ItemPrice"]) | _special(p["ItemDiscount"])
    )
    products = F.when(needs_look & raw["Products"].isNotNull(), _products_from_raw(text, raw["Products"])).otherwise(products)
    fields = {
        "TimeStamp": parse_iso_timestamp(wire["TimeStamp"]),
        "TotalPrice": total,
        "Products": products,
    }
    decoded = F.struct(*[fields.get(name, wire[name]).alias(name) for name in schemas.PURCHASE_COLUMNS])
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PURCHASE.fields])
    return F.when(_parsed_object(text, wire), decoded).otherwise(nulls)


def _special(value: Column) -> Column:
    return F.coalesce(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(False))


def _amount(value: Column, raw_text: Column) -> Column:
    """A finite number, or NaN where it came from a bare token.

    The raw text of a bare NaN token is written back quoted ("NaN"), while a
    quoted string comes back without quotes; the latter is a quoted number.
    """
    return F.when(~_special(value) | (F.isnan(value) & raw_text.startswith('"')), value)


def _products_from_raw(text: Column, entries: Column) -> Column:
    """Products rebuilt entry by entry from the raw entry texts; entries that are not objects are null."""
    amounts = F.from_json(text, _RAW_AMOUNTS, _JSON_OPTIONS)["Products"]

    def entry(e: Column, i: Column) -> Column:
        p = F.from_json(e, schemas.PRODUCT, _JSON_OPTIONS)
        raw_amount = amounts[i]
        price = _amount(p["ItemPrice"], raw_amount["ItemPrice"])
        discount = _amount(p["ItemDiscount"], raw_amount["ItemDiscount"])
        product = F.struct(
            p["ProductId"].alias("ProductId"),
            p["ItemCount"].alias("ItemCount"),
            price.alias("ItemPrice"),
            discount.alias("ItemDiscount"),
        )
        return F.when(is_json_object(e), product)

    return F.transform(entries, entry)


def decode_event(text: Column) -> Column:
    """Event struct from JSON text; null when the text is not one JSON object.

    TimeStamp stays text; Price and Discount take finite JSON numbers only.
    Records that the reader flags are checked to be one JSON object.
    """
    wire = F.from_json(text, _EVENT_WIRE, _GUARDED_OPTIONS)
    given = wire["Attributes"]
    amounts = [F.when(~_special(given[name]), given[name]).alias(name) for name in ("Price", "Discount")]
    attributes = F.when(given.isNotNull(), F.struct(given["ProductId"].alias("ProductId"), *amounts))
    fields = [(attributes if c == "Attributes" else wire[c]).alias(c) for c in schemas.EVENT_COLUMNS]
    return F.when(_parsed_object(text, wire), F.struct(*fields))


def _texts(messages, keep):
    """The messages' texts, null where one isn't a single JSON value.

    They come from a generator, so that a filter on decoded columns stays above
    it and doesn't parse every text a second time.
    """
    text = single_value(message_text(F.col("value")))
    return messages.select(*keep, F.explode(F.array(text)).alias("_t"))


def decode_purchase_messages(messages, keep=("msg_partition", "msg_offset")):
    """One row per message: ``keep`` columns plus the seven decoded purchase columns."""
    decoded = _texts(messages, keep).select(*keep, decode_purchase(F.col("_t")).alias("_p"))
    return decoded.select(*keep, *[F.col("_p")[c].alias(c) for c in schemas.PURCHASE_COLUMNS])


def decode_event_messages(messages, keep=("msg_partition", "msg_offset")):
    """One row per message: ``keep`` columns, ``malformed`` and the five event columns."""
    decoded = _texts(messages, keep).select(*keep, decode_event(F.col("_t")).alias("_e"))
    return decoded.select(
        *keep,
        F.col("_e").isNull().alias("malformed"),
        *[F.col("_e")[c].alias(c) for c in schemas.EVENT_COLUMNS],
    )
