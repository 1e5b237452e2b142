import json
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit, map_keys, parse_json, sort_array

from stowkeep.functions import json_values, paths, times
from stowkeep.functions.constants import typed_literal
from stowkeep.functions.json_scan import scan_object
from stowkeep.functions.measures import percent
from tests.build import make_df


def evaluate(spark, function, values, schema="value string"):
    df = make_df(spark, [(value,) for value in values], schema)
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            paths.bucket_of,
            {"gs://b/x/y": "b", "gs://b": "b", "gs://": "", "GS://b/x": None},
        ),
        (paths.object_name, {"gs://b/gs://b/x": "gs://b/x", "gs://é/": ""}),
        (paths.base_name, {"gs://b/x/y.z": "y.z", "gs://b/x/": "", "plain": "plain"}),
        (
            paths.file_type,
            {"gs://b/a.tar.gz": "gz", "gs://b.c/bam": "bam", "gs://b/a.b/": ""},
        ),
        (paths.parent_folder, {"gs://b/x//y": "gs://b/x//", "gs://b/x/": "gs://b/x/"}),
        (paths.without_scheme, {"gs://gs://b/gs://x": "b/x", None: None}),
        (
            paths.is_log,
            {"gs://b/catalog": True, "gs://b/rc": True, "gs://b/arc": False},
        ),
        (
            paths.escaped_name,
            {"a-b_c.txt": "a-b_c.txt", "_a b/*": "%5Fa%20b%2F%2A", "..": "%2E."},
        ),
        (paths.percent_decode, {"a+b%20%C3%A9": "a+b é"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_path_functions(spark, function, expected):
    assert evaluate(spark, function, expected) == list(expected.values())


def test_copy_log_name_replaces_only_first_slash_with_dot(spark):
    names = evaluate(
        spark, lambda source: paths.copy_log_name(source, lit("d/e")), ["s", "s/t"]
    )
    assert names == ["s-to-d.e.gsutil_copy_log.csv", "s.t-to-d/e.gsutil_copy_log.csv"]


def test_percent_rounds_half_to_even(spark):
    pairs = [
        (part, whole) for whole in (1, 7, 800, 40_000, 10**13) for part in range(8)
    ]
    df = make_df(spark, pairs, "part bigint, whole bigint")
    actual = [pct for (pct,) in df.select(percent(df.part, df.whole)).collect()]
    assert actual == [
        float(round(Fraction(100 * part, whole), 2)) for part, whole in pairs
    ]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark, at_scale):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    months = evaluate(spark, times.utc_month_start, timestamps, "value timestamp")
    assert months == [date(2024, 1, 1), date(1969, 12, 1)]
    assert times.epoch_micros("1970-01-02") == times.DAY
    assert times.epoch_micros("1970-01-01T01:00+01:00") == 0


def test_extracts_fields_only_from_valid_json_objects(spark):
    # These malformed JSON strings are synthetic test inputs.
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    non_objects = [None, "", "null", "[{}]", '"{}"', "1"]
    df = make_df(
        spark,
        [
            (text,)
            for text in [' {"a": [], "A": null}\n', "{}", *malformed, *non_objects]
        ],
    )
    keys_df = json_values.with_json_fields(df, "value").select(
        sort_array(map_keys("fields"))
    )
    assert [keys for (keys,) in keys_df.collect()] == [["A", "a"], [], *[None] * 12]


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\é:,]'),
    lambda children: st.lists(children)
    | st.dictionaries(st.text("ab", max_size=2), children),
)


@settings(deadline=None)
@given(st.dictionaries(st.text("ab", max_size=2), JSON_VALUES), st.data())
def test_scan_object_matches_json_loads(value, data):
    # Apply a synthetic mutation at a random position; the result may or may not be valid JSON.
    text = json.dumps(value)
    pos = data.draw(st.integers(0, len(text)))
    mutation = data.draw(st.text('[]{},:"1 ', max_size=1))
    head, tail = text[:pos], text[pos:]
    for variant in (text, head, head + mutation + tail, head + mutation + tail[1:]):
        try:
            expected = json.loads(variant)
        except ValueError:
            expected = None
        result = scan_object(variant)
        assert expected == (
            result and {key: json.loads(raw) for key, raw in result[1].items()}
        )


def test_escaped_names_round_trip(spark):
    texts = ["", ".", "%", "~/~", "a+b %41", "é" * 300, "x" * 180, "line\nbreak"]

    def round_trip(text):
        name = paths.escaped_name(text)
        return paths.unescape_names(concat_ws("/", name, name))

    assert evaluate(spark, round_trip, texts) == [[text, text] for text in texts]


def test_nested_strings_does_not_recurse_into_objects(spark):
    value = ["a", [["\n{", []], {"k": ["closed"]}, 1], None, '"],\\', {}, [[["}"]]]]
    (strings,) = evaluate(
        spark,
        lambda text: json_values.nested_strings(parse_json(text)),
        [json.dumps(value)],
    )
    assert [text for text in strings if text[0] not in "0["] == [
        "a",
        "\n{",
        '"],\\',
        "}",
    ]


def test_typed_literal_preserves_exact_values(spark):
    numbers = [0.1 + 0.2, 5e-324, float("-inf")]
    texts = ['"\\', "\U0001f9ec", None, ""]
    columns = typed_literal(numbers, "array<double>"), typed_literal(
        texts, "array<string>"
    )
    assert tuple(spark.range(1).select(*columns).first()) == (numbers, texts)
