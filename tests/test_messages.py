"""Test message encoding, decoding, validation and topics. The malformed messages are synthetic."""

import json

import pytest

from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_dataframe,
    make_merchant_record,
    make_messages,
    to_transaction_tuples,
    values,
)
from tillwatch import Dataset
from tillwatch.operators.ingest import (
    decode_merchant_updates,
    decode_transactions,
    validate_records,
)
from tillwatch.plans.intake import publish_transaction_events
from tillwatch.schemas import MESSAGE, TEXT_FILE, TRANSACTION
from tillwatch.sources.topics import (
    TRANSACTION_TOPIC,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)


def test_published_events_match_source_transactions(spark, lake, awkward_data):
    history_df = Dataset(spark, awkward_data).transactions()
    published_rows = values(publish_transaction_events(spark, awkward_data, lake.root))
    events = [json.loads(payload) for _, _, payload in published_rows]
    assert {tuple(event) for event in events} == {tuple(TRANSACTION.names)}
    assert_same_rows(
        to_transaction_tuples(events), values(history_df, *TRANSACTION.names)
    )
    assert [row[:2] for row in published_rows] == [
        (e["cc_num"], e["transaction_id"]) for e in events
    ]

    decoded_df = decode_transactions(lake.topic(TRANSACTION_TOPIC).snapshot())
    assert_same_table(decoded_df.select(*history_df.columns), history_df)


def test_decodes_invalid_fields_as_null_and_malformed_messages_as_null_rows(spark):
    null_row = (None, None, None)
    cases = {
        '{"cc_num": 9000000000000000019, "amt": 5, "more": [1]}': (
            "9000000000000000019",
            5,
            None,
        ),
        '{"cc_num": "007", "amt": NaN, "city_pop": 3}': ("007", None, 3),
        '{"amt": "5", "city_pop": 2147483648, "cc_num": " 1 "}': (" 1 ", None, None),
        '{"amt": {"cc_num": "inner"}, "cc_num": "1", "CITY_POP": 3}': ("1", None, None),
        '{"cc_num": "1", "amt": 5': null_row,
        '{"cc_num": "1"} and more': null_row,
        '{"cc_num": "1"},"x":null': null_row,
        '{"cc_num": "1"},"body":{"cc_num": "2"}': null_row,
        '{"x": 1, "cc_num": "1", "x": 2}': ("1", None, None),
        '[{"cc_num": "1"}]': null_row,
        "{'cc_num': '1'}": null_row,
        None: null_row,
    }
    decoded_df = decode_transactions(
        make_dataframe(spark, MESSAGE, make_messages(cases))
    )
    assert values(decoded_df, "cc_num", "amt", "city_pop") == list(cases.values())


def test_decodes_merchant_updates_from_array_or_single_record(spark):
    payloads = [
        make_merchant_record(),
        [make_merchant_record(risk_score="85"), 7],
        [],
        "[{",
    ]
    decoded_df = decode_merchant_updates(
        make_dataframe(spark, MESSAGE, make_messages(payloads))
    )
    assert values(
        decoded_df, "msg_offset", "record_index", "merchant", "risk_score"
    ) == [
        (0, 0, "Corner Shop", 10),
        (1, 0, "Corner Shop", None),
        (1, 1, None, None),
        (2, 0, None, None),
        (3, 0, None, None),
    ]


def test_validation_checks_types_not_ranges_and_preserves_rejected_content(spark):
    records = [
        make_merchant_record(risk_score=150, compliance_status="unheard of", extra=1),
        make_merchant_record(merchant=None, risk_score="high"),
        make_merchant_record(risk_score=85.0),
        make_merchant_record(last_flagged_date=20240105),
        "withdrawn",
    ]
    payload = json.dumps(records)
    text_by_path = {
        "a/whole.json": payload,
        "a/cut.json": payload[:-1],
        "a/.hidden": payload,
        "a/none": "[]",
    }
    files = [
        {"file_path": path, "file_text": text} for path, text in text_by_path.items()
    ]
    validated_df = validate_records(make_dataframe(spark, TEXT_FILE, files))
    assert values(validated_df, "record_index", "reason", "bad_field") == [
        (0, None, None),
        (1, "invalid", "merchant"),
        (2, "invalid", "risk_score"),
        (3, "invalid", "last_flagged_date"),
        (4, "invalid", None),
        (None, "unparseable", None),
    ]
    accepted, *rejected, truncated = values(validated_df, "content")
    assert (accepted, list(map(json.loads, rejected)), truncated) == (
        None,
        records[1:],
        payload[:-1],
    )


def test_json_parsing_rejects_trailing_text_but_allows_duplicate_extra_keys(spark):
    valid_json = json.dumps(make_merchant_record())
    dup_key_json = valid_json[:-1] + ', "x": 1, "x": {"y": 1, "y": 2}}'
    suffixes = [',"x":1', ',"x":null', ',"body":[]', ',"complete":true}', "}"]
    payloads = [
        *(f"[{valid_json}]{suffix}" for suffix in suffixes),
        dup_key_json,
        f"[{dup_key_json}, 7, {valid_json}]",
    ]
    files_df = make_dataframe(
        spark,
        TEXT_FILE,
        [{"file_path": "f", "file_text": payload} for payload in payloads],
    )
    accepted = (None, 10)
    rejected = [("unparseable", None)] * len(suffixes)
    expected = [*rejected, accepted, accepted, ("invalid", None), accepted]
    assert values(validate_records(files_df), "reason", "risk_score") == expected
    decoded_df = decode_merchant_updates(
        make_dataframe(spark, MESSAGE, make_messages(payloads))
    )
    assert values(decoded_df, "risk_score") == [score for _, score in expected]


def test_folder_topic_assigns_offsets_and_deduplicates_segments(spark, lake):
    topic = lake.topic("events")
    for segment in ("first", "second", "first"):
        messages_df = make_dataframe(
            spark, MESSAGE, make_messages([segment] * 20)
        ).drop("msg_offset")
        topic.publish_events(messages_df.repartition(3), segment)
    offsets, payloads = zip(
        *sorted(values(topic.snapshot(), "msg_offset", "msg_value"))
    )
    assert len(set(offsets)) == 40
    assert payloads == ("first",) * 20 + ("second",) * 20


def test_open_topic_parses_kafka_uris_and_folder_paths(spark, tmp_path):
    assert open_topic(spark, "kafka://a:1,b:2/events") == KafkaTopic(
        spark, "a:1,b:2", "events"
    )
    assert open_topic(spark, str(tmp_path)) == FolderTopic(spark, str(tmp_path))
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:1")


def test_kafka_records_encode_keys_and_values_as_utf8(spark):
    messages = [
        {"msg_key": "007", "msg_value": '{"city": "Ünal"}'},
        {"msg_value": "{}"},
    ]
    records_df = to_kafka_records(make_dataframe(spark, MESSAGE, messages), "segment")
    assert values(records_df, "key", "value")[0] == (
        b"007",
        '{"city": "Ünal"}'.encode(),
    )

    kafka_df = records_df.selectExpr(
        "*", "5L AS offset", "int(key IS NULL) AS partition"
    )
    received_df = from_kafka_records(kafka_df)
    assert received_df.schema.toNullable() == MESSAGE
    assert values(received_df, "msg_value") == [
        message["msg_value"] for message in messages
    ]
    assert len(set(values(received_df, "msg_offset"))) == 2
