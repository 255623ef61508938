"""Test envelope validation, type coercion and round trips. The malformed lines are synthetic test data."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cloakfeed.functions.screening import FINDING_TYPES, LineValidator
from cloakfeed.operators import envelopes
from cloakfeed.operators.envelopes import FLAT_NAMES, decode, encode, flat
from tests.support import awkward, brute_force
from tests.support.awkward import DESCRIPTORS, LINES_BY_REASON, line, make_raw_line
from tests.support.brute_force import validate_line, canonicalize_json
from tests.support.tables import assert_same_rows, create_table_df, collect_rows


def create_lines_df(spark, texts):
    return create_table_df(
        spark,
        "change_lines",
        [{"line_id": i, "line": text} for i, text in enumerate(texts)],
    )


def normalized(lines_df):
    return decode(lines_df).select(
        "line_id", encode(F.col("payload"), F.col("schema")).alias("line")
    )


@pytest.mark.parametrize("reason", LINES_BY_REASON)
def test_validator_returns_expected_reason(reason):
    texts = LINES_BY_REASON[reason]
    assert LineValidator(["reason"])(pa.array(texts)).field("reason").to_pylist() == [
        reason
    ] * len(texts)


def test_decodes_all_fields_of_create_event(spark):
    source = {
        "ord": 36,
        "version": "2.1.0",
        "name": "feed.shop",
        "snapshot": "true",
        "h": 12,
    }
    (row,) = collect_rows(
        decode(create_lines_df(spark, [line(DESCRIPTORS[3], source, after='{"_id":')]))
    )
    assert row["payload"] == {
        **dict.fromkeys(("patch", "filter", "updateDescription", "transaction")),
        "op": "c",
        "after": '{"_id":',
        "ts_ms": awkward.START_MS,
        "source": {
            **dict.fromkeys(("txnNumber", "stxnid", "lsid", "sequence", "tord")),
            **{
                "ord": 36,
                "rs": "r0",
                "h": "12",
                "collection": "carts",
                "version": "2.1.0",
                "connector": "store",
            },
            **{
                "name": "feed.shop",
                "ts_ms": awkward.START_MS,
                "snapshot": True,
                "db": "shop",
            },
        },
    }
    descriptor = json.loads(row["schema"])
    assert (descriptor["name"], descriptor["optional"], len(descriptor["fields"])) == (
        "a",
        False,
        3,
    )


def test_encodes_all_keys_in_canonical_order(spark):
    (row,) = collect_rows(
        normalized(
            create_lines_df(spark, [make_raw_line(descriptor='{"fields":[{}]}')])
        )
    )
    assert row["line"] == (
        '{"schema":{"name":null,"optional":false,"type":null,"fields":[{"field":null,"name":null,"optional":false,'
        '"type":null,"version":0,"fields":null,"items":null,"default":null,"parameters":null}]},'
        '"payload":{"patch":null,"filter":null,"op":null,"updateDescription":null,"after":null,'
        '"source":{"ord":0,"rs":null,"h":null,"txnNumber":null,"stxnid":null,"collection":null,"version":null,'
        '"lsid":null,"sequence":null,"connector":null,"name":null,"tord":null,"ts_ms":0,"snapshot":null,"db":null},'
        '"ts_ms":0,"transaction":null}}'
    )


def test_normalization_is_idempotent(spark):
    df = normalized(
        create_lines_df(
            spark,
            LINES_BY_REASON[None] + [line(descriptor) for descriptor in DESCRIPTORS],
        )
    )
    assert_same_rows(normalized(df), collect_rows(df), line=canonicalize_json)


def test_replace_document_preserves_other_fields(spark):
    decoded_df = decode(create_lines_df(spark, LINES_BY_REASON[None]))
    expected = [
        {**row, "payload": {**row["payload"], "after": "new"}}
        for row in collect_rows(decoded_df)
    ]
    assert_same_rows(envelopes.replace_document(decoded_df, F.lit("new")), expected)


def test_fail_on_invalid_raises_for_invalid_line(spark):
    def validate_or_fail(*texts):
        return envelopes.fail_on_invalid(
            envelopes.validate(create_lines_df(spark, texts)), F.col("line_id")
        )

    assert validate_or_fail(line(), line()).count() == 2
    with pytest.raises(SparkRuntimeException, match="invalid line in 1: unknown_field"):
        validate_or_fail(line(), line(before=None)).count()


def test_decode_tolerates_invalid_unicode(spark):
    invalid_utf8 = line(after="a?b").encode().replace(b"?", b"\xff")
    lone_surrogate = make_raw_line(
        payload='"after":"a\\ud800b"', descriptor='{"name":"\\udc00"}'
    ).encode()
    texts = [
        invalid_utf8,
        b" " + invalid_utf8 + b" ",
        lone_surrogate,
        lone_surrogate + b" ",
        None,
        b"[" * 100_000,
    ]
    lines_df = spark.createDataFrame([(text,) for text in texts], "line binary").select(
        F.col("line").cast("string")
    )
    documents = [
        row.after
        for row in decode(lines_df).select("payload.after", "schema").collect()
    ]
    assert [(text[0], len(text), text[-1]) for text in documents] == [("a", 3, "b")] * 4


def test_decoding_fuzzed_lines_matches_reference(spark):
    rng = random.Random(7)
    corpus = [text for text in LINES_BY_REASON[None] if len(text) < 1000] + [
        line(DESCRIPTORS[3]),
        line(DESCRIPTORS[6]),
    ]
    fragments = [
        "",
        *'{}[]",:-.0e \\',
        "null",
        "true",
        '"ord":1,',
        ',"payload":',
        '"schema":{},',
    ]

    def mutate(text):
        offset = rng.randrange(len(text))
        return (
            text[:offset]
            + rng.choice(fragments)
            + text[offset + rng.choice([0, 0, 1, 1, 7]) :]
        )

    texts = [mutate(rng.choice(corpus)) for _ in range(6000)]
    verdicts = [validate_line(text) for text in texts]
    expected = [
        {
            "line_id": i,
            "reason": verdict.reason,
            **(dict.fromkeys(FLAT_NAMES) if verdict.reason else verdict.flat()),
        }
        for i, verdict in enumerate(verdicts)
    ]
    decoded_df = envelopes.decode_all(create_lines_df(spark, texts)).select(
        "line_id", "reason", *flat(*FLAT_NAMES)
    )
    assert_same_rows(decoded_df, expected, update_description=canonicalize_json)


def object_strategy(kind, depth=3):
    scalars = st.sampled_from(
        [None, None, True, "true", "last", "7", "é\n", 0, -5, 2**31, 1.5, [], {}]
    )

    def value_strategy(key):
        if key == "fields" and depth:
            return st.lists(st.none() | object_strategy("field", depth - 1), max_size=2)
        if key in ("schema", "payload", "source", "items", "parameters") and depth:
            return object_strategy("descriptor" if key == "schema" else key, depth - 1)
        return scalars

    keys = brute_force.KEYS[kind].split()
    required_fields = st.fixed_dictionaries(
        {key: value_strategy(key) for key in keys if key in ("payload", "source")}
    )
    optional_fields = st.lists(
        st.one_of(*(st.tuples(st.just(key), value_strategy(key)) for key in keys)),
        max_size=3,
    )
    return st.builds(
        lambda required, optional: {**dict(optional), **required},
        required_fields,
        optional_fields,
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(object_strategy("envelope"))
def test_vectorized_and_fallback_paths_agree(envelope):
    compact = json.dumps(envelope, separators=(",", ":"))
    spaced = json.dumps(envelope)
    compact_result, spaced_result = LineValidator(list(FINDING_TYPES))(
        pa.array([compact, spaced])
    ).to_pylist()
    assert (
        compact_result["reason"]
        == spaced_result["reason"]
        == validate_line(compact).reason
    )
    assert compact_result["descriptor"] == spaced_result["descriptor"]
    assert json.loads(compact_result["written_payload"] or "0") == json.loads(
        spaced_result["written_payload"] or "0"
    )


def test_each_line_is_validated_and_parsed_once(spark, capsys):
    decode(create_lines_df(spark, [line()]).repartition(2)).select(
        *flat(*FLAT_NAMES)
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("from_json")) == (1, 1)
