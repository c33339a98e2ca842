"""Small literal inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from cartwheel import schemas

# One batch of 13 purchase messages: window bounds, a repeated product, the
# threshold itself, an alert, a future order without lines, an empty id with a
# bad time and no payment type, a duplicate, a duplicated missing session, a
# zero and a null total, and two malformed messages.
PURCHASE_BATCH = [
    '{"SessionId":"s1","TimeStamp":"2025-07-01T11:00:00","UserId":"u1","TotalPrice":800.0,"OrderId":"o1","PaymentType":"CreditCard","Products":[{"ProductId":"A","ItemCount":2,"ItemPrice":200.0,"ItemDiscount":5.0},{"ProductId":"B","ItemCount":1,"ItemPrice":400.0,"ItemDiscount":0.0}]}',
    '{"SessionId":"s2","TimeStamp":"2025-07-01T12:00:00","UserId":"u1","TotalPrice":1000.0,"OrderId":"o2","PaymentType":"Paypal","Products":[{"ProductId":"B","ItemCount":1,"ItemPrice":400.0,"ItemDiscount":0.0},{"ProductId":"A","ItemCount":1,"ItemPrice":200.0,"ItemDiscount":0.0},{"ProductId":"A","ItemCount":2,"ItemPrice":200.0,"ItemDiscount":0.0}]}',
    '{"SessionId":"s3","TimeStamp":"2025-07-01T10:59:59","UserId":"u2","TotalPrice":10000.0,"OrderId":"o3","PaymentType":"CreditCard","Products":[{"ProductId":"C","ItemCount":10,"ItemPrice":1000.0,"ItemDiscount":0.0}]}',
    '{"SessionId":"s4","TimeStamp":"2025-07-01T11:30:00","UserId":"u3","TotalPrice":10600.0,"OrderId":"o4","PaymentType":"CashOnDelivery","Products":[{"ProductId":"A","ItemCount":1,"ItemPrice":200.0,"ItemDiscount":0.0},{"ProductId":"B","ItemCount":1,"ItemPrice":400.0,"ItemDiscount":0.0},{"ProductId":"C","ItemCount":10,"ItemPrice":1000.0,"ItemDiscount":30.0}]}',
    '{"SessionId":"s5","TimeStamp":"2025-07-01T12:00:01","UserId":"u2","TotalPrice":50.0,"OrderId":"o5","PaymentType":"Paypal","Products":[]}',
    '{"SessionId":"","TimeStamp":"not-a-time","UserId":"u4","TotalPrice":400.0,"OrderId":"o6","PaymentType":null,"Products":[{"ProductId":"B","ItemCount":1,"ItemPrice":400.0,"ItemDiscount":0.0}]}',
    '{"SessionId":"s1","TimeStamp":"2025-07-01T11:00:00","UserId":"u1","TotalPrice":800.0,"OrderId":"o1","PaymentType":"CreditCard","Products":[{"ProductId":"A","ItemCount":2,"ItemPrice":200.0,"ItemDiscount":5.0},{"ProductId":"B","ItemCount":1,"ItemPrice":400.0,"ItemDiscount":0.0}]}',
    '{"TimeStamp":"2025-07-01T11:10:00","UserId":"u5","TotalPrice":20000.0,"OrderId":"o7","PaymentType":"Paypal","Products":[]}',
    '{"TimeStamp":"2025-07-01T11:10:00","UserId":"u5","TotalPrice":20000.0,"OrderId":"o7","PaymentType":"Paypal","Products":[]}',
    '{"SessionId":"s8","TimeStamp":"2025-07-01T11:20:00","UserId":"u5","TotalPrice":0.0,"OrderId":"o8","PaymentType":"Paypal","Products":[]}',
    '{"SessionId":"s9","TimeStamp":"2025-07-01T11:20:00","UserId":"u5","TotalPrice":null,"OrderId":"o9","PaymentType":"Paypal","Products":[]}',
    "{broken",
    "not json",
]

AS_OF = "2025-07-01T12:00:00"
BROKER_TIME = dt.datetime(2025, 7, 1, 12, 0, 0)


def topic(spark, values, partition=0, first_offset=0, topic_name="t"):
    """A recorded topic table of the given message texts (None is a tombstone)."""
    rows = [
        (topic_name, partition, first_offset + i, BROKER_TIME, None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def event(user, name, when="2025-07-01T10:00:00", product="P1"):
    return (
        '{"UserId":"%s","SessionId":"x","EventName":"%s","TimeStamp":"%s",'
        '"Attributes":{"ProductId":"%s","Price":10.0,"Discount":1.0}}' % (user, name, when, product)
    )
