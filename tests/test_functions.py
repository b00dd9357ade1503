"""Edge-case tests for column expressions."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.awkward import payload
from tests.support import assert_rows_equal, at, make_dataframe, collect_rows
from treeledger.functions import paths, strict_json, times
from treeledger.functions.events import event_id, event_payload
from treeledger.operators.messages import decode_messages


def assert_expression_results(spark, data_type, expression, cases):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(collect_rows(df.select("value", expression))) == cases


def test_extension(spark):
    cases = {
        "/r/a.JPG": ".jpg",
        "/r/a.tar.gz": ".gz",
        "/r.d/Makefile": "makefile",
        "/r/.galleryrc": ".galleryrc",
        "/r/a.": ".",
        "/r/.a.b": ".b",
        "/r/a.ÄÖ\n": ".äö\n",
        "/r/": "",
    }
    assert_expression_results(spark, "string", paths.extension("value"), cases)


def test_parent_and_dirname(spark):
    assert_expression_results(
        spark,
        "string",
        paths.parent("value"),
        {"/é/😀/ü": "/é/😀", "/a": "", "a": None, "a//b": "a/", "": None},
    )
    assert_expression_results(
        spark,
        "string",
        paths.dirname("value"),
        {"/é/ü": "/é", "/a": "/", "a": ".", "a/": "a", None: None},
    )


def test_path_join(spark):
    assert_expression_results(
        spark,
        "string",
        paths.path_join("value", lit("x")),
        {"/a": "/a/x", "/a//": "/a/x", "/": "/x"},
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            "/a/*.t?t",
            {
                "/a/.txt": True,
                "/a/x\n.t😀t": True,
                "/a/b/c.txt": False,
                "/a/x.t/t": False,
                "/a/x.txt\n": False,
            },
        ),
        (
            "**/[a]_%(",
            {
                "/x/y/[a]_%(": True,
                "/[a]_%(": True,
                "[a]_%(": False,
                "/a_%(": False,
                "/[a]x%(": False,
            },
        ),
        ("", {"": True, "a": False}),
    ],
)
def test_wildcards(spark, pattern, cases):
    assert_expression_results(
        spark, "string", paths.matches_wildcards(col("value"), pattern), cases
    )


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_999, tzinfo=UTC)
    cases = {
        at(-1): "1969-12-31T23:59:59.999Z",
        dst_gap_timestamp: "2024-03-10T02:30:00.250Z",
    }
    assert_expression_results(spark, "timestamp", times.iso_millis("value"), cases)
    assert_expression_results(
        spark,
        "timestamp",
        times.utc_hour("value"),
        {at(-1): at(-3_600_000), at(3_599_999): at(0)},
    )


def test_event_format(spark):
    schema = "import_id long, tree_id long, entry_count long, new_count long, changed_count long, deleted_count long"
    expected = '{"import_id":"2","tree_id":1,"entryCount":5,"newCount":0,"changedCount":2,"deletedCount":1}'
    assert_rows_equal(
        make_dataframe(spark, schema, [(2, 1, 5, 0, 2, 1)]).select(
            event_id(), event_payload()
        ),
        [("2_done", expected)],
    )


def test_decode_messages_matches_strict_json_parser(spark):
    # Synthetic payloads, deliberately malformed.
    valid_payload = payload(1, 2)
    numbers = [
        "1.0",
        "1e3",
        "12E-1",
        "-0",
        "1.5",
        "1e-30",
        "1e400",
        "01",
        "+1",
        "1.",
        "NaN",
    ]
    numbers += ['"1"', "true", "null", "[1]"]
    numbers += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63 - 1}.0",
        "1.000000000000000000000000001",
        "1e18",
    ]
    numbers += [
        "9007199254740993e0",
        f"{2**63 - 1}e0",
        "1.00000000000000000001e0",
        "1e-400",
        "0e400",
        f"1.{'0' * 60}",
    ]
    import_ids = [
        '"007"',
        '""',
        '"-1"',
        '"1 "',
        '"1\\n"',
        '"١"',
        '"\\u0031"',
        f'"{2**63}"',
        f'"{"0" * 30}1"',
        "1",
    ]
    payloads = [f'{valid_payload[:-1]}, "tree_id": {number}}}' for number in numbers]
    payloads += [
        f'{valid_payload[:-1]}, "import_id": {value}}}' for value in import_ids
    ]
    payloads += [
        valid_payload.replace('"tree_id": 1', f'"tree_id": {number}')
        for number in numbers
    ]
    extras = ["[" * 1200 + "]" * 1200, "[" * 1200 + "1,]" + "]" * 1199, "[[[}]]"]
    extras += ["9" * 1200, f'{{"{"k" * 60_000}": "]"}}']
    payloads += [f'{valid_payload[:-1]}, "extra": {extra}}}' for extra in extras]
    payloads += [
        valid_payload + suffix
        for suffix in (" \n", " x", "]", ",0]", ",1", valid_payload, "\0", "/**/")
    ]
    payloads += [
        "",
        " ",
        "null",
        "1,2",
        f"[{valid_payload}]",
        "﻿" + valid_payload,
        valid_payload.replace('"', "'"),
        valid_payload.upper(),
        valid_payload[:-1] + ",}",
    ]
    decoded = decode_messages(
        make_dataframe(spark, "payload string", [(text,) for text in payloads])
    )
    assert_rows_equal(
        decoded, [(text, *brute_force.decode_message(text)) for text in payloads]
    )


def test_decodes_extreme_nesting_and_exponents_with_python_fallback_only_when_needed(
    spark, monkeypatch
):
    # Synthetic payloads with deliberately extreme nesting depth and exponents.
    valid_payload = payload(1, 2)
    payloads = [
        valid_payload,
        f'{valid_payload[:-1]}, "extra": {"[" * 10**5}{"]" * 10**5}}}',
        valid_payload.replace(": 0", f": 0e{'9' * 30}"),
    ]
    messages = make_dataframe(spark, "payload string", zip(payloads))
    assert_rows_equal(
        decode_messages(messages).drop("payload"),
        [brute_force.decode_message(valid_payload)] * 3,
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
    monkeypatch.setattr(
        strict_json, "restated", lambda text, keys: when(text.isNotNull(), "{}")
    )
    assert_rows_equal(
        decode_messages(messages).filter("status = 'ok'").select("payload"),
        [(valid_payload,)],
    )
