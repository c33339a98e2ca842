"""Published messages: event documents keep null fields, intake jobs publish
accepted records and set rejected ones aside."""

import json

from cartwheel.functions.decoding import decode_purchase_messages
from cartwheel.operators import quality
from cartwheel.plans import event_jobs
from cartwheel.sources.tables import read_event_log, table_path
from tests.literal import PURCHASE_BATCH, topic


def test_publish_json_keeps_nulls(spark, odd):
    published = {r.doc_id: r for r in event_jobs.publish_json(spark, odd).collect()}
    docs = read_event_log(spark, table_path(odd, "event_log")).collect()
    assert len(published) == len(docs)
    for doc in docs:
        message = published[doc.doc_id]
        assert message.topic == "user-events"
        value = json.loads(message.value)
        assert list(value) == ["UserId", "SessionId", "EventName", "TimeStamp", "Attributes"]
        assert (value["UserId"], value["SessionId"], value["EventName"], value["TimeStamp"]) == (
            doc.UserId, doc.SessionId, doc.EventName, doc.TimeStamp
        )
        if doc.Attributes is None:
            assert value["Attributes"] is None
        else:
            assert list(value["Attributes"]) == ["ProductId", "Price", "Discount"]
            assert value["Attributes"]["ProductId"] == doc.Attributes.ProductId


def test_keep_duplicates_switch(spark):
    batch = decode_purchase_messages(topic(spark, PURCHASE_BATCH)).drop("msg_partition", "msg_offset")
    assert quality.invalid_purchases(batch, keep_duplicates=True).count() == 6
    assert quality.invalid_purchases(batch).count() == 4


def test_custom_alert_wording(spark):
    batch = decode_purchase_messages(topic(spark, PURCHASE_BATCH))
    text = quality.alert_messages(batch, heading="Big order", currency="EUR").collect()[0].text
    assert text.split("\n") == ["Big order", "User: u3", "Order: o4", "Amount: 10600.00 EUR"]
