"""Plain-Python statements of the decoding and contract rules, applied record
by record. Tests compare the Spark jobs with them."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DIGITS = re.compile(r"^[0-9]+$")


def text_of(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def parse_object(text: str | None):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_double(v, nan=True):
    """A finite number; purchases also take a bare NaN."""
    if isinstance(v, bool) or not isinstance(v, int | float) or math.isinf(v) or (math.isnan(v) and not nan):
        return None
    return float(v)


def as_int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def as_timestamp(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    text = v.replace("Z", "+00:00")
    head, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        text = head + "." + (digits + "000000")[:6] + rest[len(digits):]
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def decode_purchase(value):
    obj = parse_object(text_of(value))
    if obj is None:
        return (None,) * 7
    products = obj.get("Products")
    if isinstance(products, list):
        lines = []
        for p in products:
            if isinstance(p, dict):
                lines.append(
                    (as_text(p.get("ProductId")), as_int32(p.get("ItemCount")), as_double(p.get("ItemPrice")), as_double(p.get("ItemDiscount")))
                )
            else:
                lines.append(None)
        products = lines
    else:
        products = None
    return (
        as_text(obj.get("SessionId")),
        as_timestamp(obj.get("TimeStamp")),
        as_text(obj.get("UserId")),
        as_double(obj.get("TotalPrice")),
        as_text(obj.get("OrderId")),
        as_text(obj.get("PaymentType")),
        products,
    )


def decode_event(value):
    obj = parse_object(text_of(value))
    if obj is None:
        return (True,) + (None,) * 5
    attrs = obj.get("Attributes")
    if isinstance(attrs, dict):
        attrs = (as_text(attrs.get("ProductId")), as_double(attrs.get("Price"), nan=False), as_double(attrs.get("Discount"), nan=False))
    else:
        attrs = None
    return (
        False,
        as_text(obj.get("UserId")),
        as_text(obj.get("SessionId")),
        as_text(obj.get("EventName")),
        as_text(obj.get("TimeStamp")),
        attrs,
    )


def _strict_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj


def _reject_constant(name):
    raise ValueError(name)


def _is_amount(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int | float):
        return math.isfinite(float(v))
    return isinstance(v, str) and bool(DECIMAL_TEXT.fullmatch(v)) and math.isfinite(float(v))


def _amount(v):
    return float(v)


def _is_count(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -(2**63) <= v < 2**63
    if isinstance(v, float):
        return v.is_integer() and -(2**63) <= v < 2**63
    return isinstance(v, str) and bool(DIGITS.fullmatch(v)) and int(v) < 2**63


def check_event(value):
    """(accepted, UserId, SessionId, EventName, TimeStamp, ProductId, Price, Discount)."""
    obj = _strict_object(text_of(value))
    if not isinstance(obj, dict):
        return (False,) + (None,) * 7
    attrs = obj.get("Attributes")
    ok = all(isinstance(obj.get(k), str) for k in ("UserId", "SessionId", "EventName", "TimeStamp"))
    ok = ok and isinstance(attrs, dict) and isinstance(attrs.get("ProductId"), str)
    ok = ok and _is_amount(attrs.get("Price")) and _is_amount(attrs.get("Discount"))
    if not ok:
        return (False,) + (None,) * 7
    return (
        True, obj["UserId"], obj["SessionId"], obj["EventName"], obj["TimeStamp"],
        attrs["ProductId"], _amount(attrs["Price"]), _amount(attrs["Discount"]),
    )


def check_order(obj):
    """(accepted, SessionId, TimeStamp, UserId, TotalPrice, OrderId, PaymentType, Products) for a parsed order."""
    if not isinstance(obj, dict):
        return (False,) + (None,) * 7
    ok = all(isinstance(obj.get(k), str) for k in ("SessionId", "TimeStamp", "UserId", "OrderId", "PaymentType"))
    ok = ok and _is_amount(obj.get("TotalPrice"))
    products = obj.get("Products")
    ok = ok and isinstance(products, list)
    if ok:
        for p in products:
            ok = ok and isinstance(p, dict) and isinstance(p.get("ProductId"), str)
            ok = ok and _is_count(p.get("ItemCount")) and _is_amount(p.get("ItemPrice")) and _is_amount(p.get("ItemDiscount"))
    if not ok:
        return (False,) + (None,) * 7
    lines = [(p["ProductId"], int(float(p["ItemCount"])) if not isinstance(p["ItemCount"], int) else p["ItemCount"],
              _amount(p["ItemPrice"]), _amount(p["ItemDiscount"])) for p in products]
    return (True, obj["SessionId"], obj["TimeStamp"], obj["UserId"], _amount(obj["TotalPrice"]), obj["OrderId"], obj["PaymentType"], lines)


def check_purchase(value):
    return check_order(_strict_object(text_of(value)))


def fanout_request(body):
    """Rows (position, n_items, order fields...) of an accepted request, or None when rejected."""
    obj = _strict_object(body)
    if not isinstance(obj, list):
        return None
    checked = [check_order(o) for o in obj]
    if not all(c[0] for c in checked):
        return None
    return [(i, len(obj)) + c[1:] for i, c in enumerate(checked)]
