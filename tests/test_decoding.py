"""Decoding and contract checks against the plain-Python statement of the rules."""

import pytest

from cartwheel.functions.decoding import decode_event_messages, decode_purchase_messages
from cartwheel.plans import event_jobs
from cartwheel.sources.tables import read_purchase_requests, read_topic_table, table_path
from tests import decoding_rules as ref
from tests.helpers import as_multiset
from tests.literal import topic


def _records(spark, root, table):
    return read_topic_table(spark, table_path(root, table)).select("msg_partition", "msg_offset", "value").collect()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_decode_purchases_matches_rules(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = event_jobs.decode_purchases(spark, root).collect()
    expected = [(r[0], r[1]) + ref.decode_purchase(r[2]) for r in _records(spark, root, "purchase_messages")]
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_decode_events_matches_rules(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = event_jobs.decode_events(spark, root).collect()
    expected = [(r[0], r[1]) + ref.decode_event(r[2]) for r in _records(spark, root, "event_messages")]
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_event_contract_matches_rules(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = event_jobs.event_contract(spark, root).collect()
    assert all((not r["accepted"]) == bool(r["errors"]) for r in got)
    trimmed = [tuple(r)[:-1] for r in got]
    expected = [(r[0], r[1]) + ref.check_event(r[2]) for r in _records(spark, root, "event_messages")]
    assert as_multiset(trimmed) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_purchase_contract_matches_rules(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = event_jobs.purchase_contract(spark, root).collect()
    assert all((not r["accepted"]) == bool(r["errors"]) for r in got)
    trimmed = [tuple(r)[:-1] for r in got]
    expected = [(r[0], r[1]) + ref.check_purchase(r[2]) for r in _records(spark, root, "purchase_messages")]
    assert as_multiset(trimmed) == as_multiset(expected)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_request_fanout_matches_rules(spark, scale, request):
    root = request.getfixturevalue(scale)
    got = event_jobs.purchase_request_fanout(spark, root).collect()
    requests = read_purchase_requests(spark, table_path(root, "purchase_requests")).collect()
    expected = []
    for r in requests:
        rows = ref.fanout_request(r["body"])
        expected += [(r["request_id"],) + row for row in rows or []]
    assert as_multiset(got) == as_multiset(expected)


# Made-up texts that begin with an object but hold more than one value.
MORE_THAN_ONE_VALUE = ['{"a":1} x', '{"a":1}{"a":1}', '{"a":1},{"a":1}', '{"a":1}] x', '{"a":1},0] x', '{"a":1} }']


def test_malformed_events(spark):
    # Made-up bodies: lenient tokens, single quotes, non-objects and truncation.
    bodies = ['{"UserId":"u","Attributes":{"Price":NaN}}', '{"a":Infinity}', "{}", ' {"a":1} ', '{"X":1,"X":2}']
    broken = ["{'UserId':'u'}", "[1]", '"x"', "{trunc", "", None, *MORE_THAN_ONE_VALUE]
    rows = decode_event_messages(topic(spark, bodies + broken)).orderBy("msg_offset").collect()
    assert [r.malformed for r in rows] == [False] * len(bodies) + [True] * len(broken)


def test_event_amounts_are_finite_numbers(spark):
    bodies = ['{"Attributes":{"Price":%s,"Discount":1}}' % x for x in ('"NaN"', '"Infinity"', "NaN", "Infinity", '"2"', "2")]
    rows = decode_event_messages(topic(spark, bodies)).orderBy("msg_offset").collect()
    assert [r.Attributes.Price for r in rows] == [None] * 5 + [2.0]
    assert all(r.Attributes.Discount == 1 for r in rows)


def test_purchases_are_one_value(spark):
    bodies = [text.replace('"a":1', '"OrderId":"o"') for text in MORE_THAN_ONE_VALUE]
    rows = decode_purchase_messages(topic(spark, ['{"OrderId":"o"}', *bodies])).orderBy("msg_offset").collect()
    assert [r.OrderId for r in rows] == ["o"] + [None] * len(bodies)


# Made-up purchase bodies: wrong container types, non-object entries, quoted and bare special numbers.
EDGE_PURCHASES = [
    '{"Products":{"ProductId":"a"}}',
    '{"Products":[1,"x",null,{"ProductId":"p","ItemCount":true}]}',
    '{"TotalPrice":true,"OrderId":false}',
    '{"TotalPrice":1e400,"Products":[{"ItemCount":-2147483648,"ItemPrice":-0.0}]}',
    '{"TotalPrice":"NaN","Products":[{"ItemPrice":NaN,"ItemDiscount":"Infinity"},{"ItemPrice":"NaN","ItemDiscount":1}]}',
    '{"TotalPrice":NaN,"Products":[{"ProductId":"q","ItemPrice":Infinity}]}',
    '{"TimeStamp":"2026-05-23T05:36:18.123456789+14:00"}',
    '{"TimeStamp":"2026-5-23T05:36:18"}',
    '{"TimeStamp":"2026-05-23T24:00:00"}',
    '{"SessionId":"s","TotalPrice":5.0,"Products":[{"ProductId":"a","ItemCount":1},{"Produ',
]


def test_purchase_edge_cases_match_rules(spark):
    got = decode_purchase_messages(topic(spark, EDGE_PURCHASES)).orderBy("msg_offset").collect()
    expected = [(0, i) + ref.decode_purchase(v.encode()) for i, v in enumerate(EDGE_PURCHASES)]
    assert as_multiset(got) == as_multiset(expected)
