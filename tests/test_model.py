import json
import random

import pytest

from stowkeep.cleanup.jobs import cleanup_annotate
from stowkeep.model import jobs
from stowkeep.sinks.versions import get_current_version
from stowkeep.sources.text_files import read_delimited
from tests.build import (
    entity,
    link,
    read_table,
    row,
    stored,
    workspace,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows

_SCALARS = [
    None,
    True,
    7,
    1.5,
    "",
    "text",
    "gs://b/x",
    'gs://b/"]{\\\né',
    '["gs://b/no"]',
]


def random_value(rng: random.Random, depth: int = 0):
    kind = (
        rng.choice(["scalar", "scalar", "list", "tagged", "object"])
        if depth < 5
        else "scalar"
    )
    if kind == "scalar":
        return rng.choice(_SCALARS)
    items = [random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if kind == "tagged":
        return {
            "items": items,
            "itemsType": rng.choice(["AttributeValue", "EntityReference"]),
        }
    return (
        items
        if kind == "list"
        else {f"gs://{key}": item for key, item in enumerate(items)}
    )


def leaves(value, depth: int = 0) -> list[tuple]:
    if not isinstance(value, list):
        return [(depth, value)]
    return [leaf for item in value for leaf in leaves(item, depth + 1)]


@pytest.fixture(scope="module")
def random_values():
    rng = random.Random(4)
    return {f"e{i}": random_value(rng) for i in range(600)}


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory, random_values):
    entities = [
        entity("a", name, {"value": value}) for name, value in random_values.items()
    ]
    return write_tables(tmp_path_factory.mktemp("random"), entities=entities)


def test_extracts_paths_from_random_values(spark, random_dir, random_values):
    def extract_items(value) -> list:
        if isinstance(value, dict):
            return value["items"] if value.get("itemsType") == "AttributeValue" else []
        return [leaf for _, leaf in leaves(value)]

    assert normalize_rows(
        jobs.model_paths(spark, random_dir).select("entity", "path")
    ) == in_order(
        (name, item)
        for name, value in random_values.items()
        for item in extract_items(value)
        if isinstance(item, str) and item.startswith("gs://")
    )


def test_flattens_random_nested_lists(spark, random_dir, random_values):
    flattened_df = jobs.nested_list_flatten(spark, random_dir)
    assert normalize_rows(
        flattened_df.select("entity", "leaf_no", "depth", "string_value")
    ) == in_order(
        (name, leaf_no, depth, leaf if isinstance(leaf, str) else None)
        for name, value in random_values.items()
        if isinstance(value, list)
        for leaf_no, (depth, leaf) in enumerate(leaves(value), start=1)
    )


def test_writes_attribute_and_quarantine_tables(spark, awkward_dir, output):
    paths_df = jobs.model_paths(spark, awkward_dir, output=output)
    attributes_df = read_delimited(
        spark, written(spark, output, "attributes"), paths_df.schema
    )
    assert normalize_rows(attributes_df) == normalize_rows(paths_df)
    quarantine_df = spark.read.parquet(written(spark, output, "quarantine"))
    problems = normalize_rows(quarantine_df.select("name", "entity", "problem"))
    assert {("b", None, "unreadable"), ("b", "s7", "unknown_items_type")} <= set(
        problems
    )


def test_workspace_filter_returns_matching_subset(spark, awkward_dir):
    all_paths_df = jobs.model_paths(spark, awkward_dir)
    filtered_df = jobs.model_paths(spark, awkward_dir, workspaces=["other lab/a"])
    assert (
        normalize_rows(filtered_df)
        == normalize_rows(all_paths_df.where("namespace = 'other lab'"))
        != []
    )


@pytest.mark.parametrize(
    ("layout", "new"), [("nested", "gs://v/a/x"), ("mirror", "gs://v/x")]
)
def test_rewrite_changes_only_matching_paths(spark, tmp_path, output, layout, new):
    def make_attributes(path: str) -> str:
        tagged = {"items": [path, ["gs://a/x"]], "itemsType": "AttributeValue"}
        values = {"file": path, "list": [[path, {"k": "gs://a/x"}]], "tagged": tagged}
        unchanged = {"sample": "gs://a/x", "gs://a/x": "gs://ab/x", "twice": "gs://b/x"}
        return '{"exact":  1.10e2,\n' + json.dumps(values | unchanged)[1:]

    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace("a", {"file": "gs://a/x", "description": "gs://a/x"})],
        # The truncated attributes JSON is synthetic test data.
        entities=[
            entity("a", "s1", make_attributes("gs://a/x")),
            entity("a", "s2", '{"cut": "gs://a/'),
        ],
        agenda=[
            row("agenda", *pair) for pair in [("gs://a", "v"), ("b", "v"), ("b", "w")]
        ],
    )
    jobs.model_path_rewrite(spark, data_dir, output=output, layout=layout)

    version_dir = get_current_version(spark, output)
    entities = {
        record["entity"]: record["attributes"]
        for record in read_table(version_dir, "entities")
    }
    assert entities == {"s1": make_attributes(new), "s2": '{"cut": "gs://a/'}
    (updated_workspace,) = read_table(version_dir, "workspaces")
    assert json.loads(updated_workspace["attributes"]) == {
        "file": new,
        "description": "gs://a/x",
    }
    assert normalize_rows(spark.read.parquet(f"{version_dir}/ambiguous_sources")) == [
        ("b", 2)
    ]


def test_rewritten_tables_reference_exactly_the_expected_paths(
    spark, medium_dir, output
):
    changes_df = jobs.model_path_rewrite(spark, medium_dir, output=output).drop(
        "mirror_path"
    )
    unchanged_df = jobs.model_paths(spark, medium_dir).exceptAll(
        changes_df.drop("nested_path")
    )
    rewritten_df = jobs.model_paths(spark, get_current_version(spark, output))
    assert not changes_df.isEmpty()
    assert normalize_rows(rewritten_df) == normalize_rows(
        unchanged_df.union(changes_df.drop("old_path"))
    )


@pytest.mark.parametrize("depth", [1_100, 5_000])
def test_handles_deeply_nested_lists(spark, tmp_path, depth):
    items_json = '"gs://a/deep", {"closed": ["gs://a/dead"]}, ' + "9" * 2_000
    attributes_json = (
        f'{{"f": "gs://a/plain", "l": {"[" * depth}{items_json}{"]" * depth}}}'
    )
    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace("a")],
        # The truncated attributes JSON is synthetic test data.
        entities=[
            entity("a", "whole", attributes_json),
            entity("a", "cut", attributes_json[:-2]),
        ],
        bucket_objects=[stored(f"gs://a/{name}") for name in ("plain", "deep", "dead")],
    )
    nominated_df = cleanup_annotate(spark, data_dir).where("nominated_for_removal = 1")
    assert normalize_rows(nominated_df.select("path")) == [("gs://a/dead",)]
    flattened_df = jobs.nested_list_flatten(spark, data_dir).select(
        "leaf_no", "depth", "leaf_type"
    )
    assert normalize_rows(flattened_df) == [
        (1, depth, "string"),
        (2, depth, "object"),
        (3, depth, "number"),
    ]
    errors_df = jobs.model_value_errors(spark, data_dir).select("entity", "problem")
    assert normalize_rows(errors_df) == [("cut", "unreadable")]


def test_numeric_literals_are_preserved_verbatim(spark, tmp_path):
    numbers = ["1e400", "1234567890" * 4 + "123", "-0.0", "0." + "3" * 50, "12.5"]
    workspaces = [workspace(number, f'{{"n": {number}}}') for number in numbers]
    attributes_df = jobs.workspace_attributes_all(
        spark, write_tables(tmp_path, workspaces=workspaces)
    )
    expected = in_order((number, "number", number) for number in numbers)
    assert (
        normalize_rows(
            attributes_df.select(
                "name", "value_type", attributes_df.value_json.alias("text")
            )
        )
        == expected
    )


def test_rewrite_uses_longest_prefix_for_overlapping_sources(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        entities=[
            entity("a", "s1", {"f": ["gs://a/sub/x", "gs://a/y", "gs://a/sub/x"]})
        ],
        agenda=[row("agenda", "a", "v"), row("agenda", "a/sub", "w")],
    )
    changes_df = jobs.model_path_rewrite(
        spark, data_dir, output=output, layout="mirror"
    )
    expected = ["gs://w/x", "gs://v/y", "gs://w/x"]
    version_dir = get_current_version(spark, output)
    assert normalize_rows(changes_df.select("mirror_path")) == in_order(zip(expected))
    assert json.loads(read_table(version_dir, "entities")[0]["attributes"]) == {
        "f": expected
    }
    overlaps_df = spark.read.parquet(f"{version_dir}/overlapping_sources")
    assert normalize_rows(overlaps_df) == [("gs://a/sub/", "gs://a/")]


def test_entity_set_footprint_handles_high_fanout_deep_chains_and_cycles(
    spark, tmp_path
):
    members = [f"m{n}" for n in range(12_000)]
    member_refs = {
        "itemsType": "EntityReference",
        "items": [link(name) for name in members],
    }
    entities = [
        *(entity("a", f"set{n}", {"all": link("hub")}, "sample_set") for n in range(4)),
        entity("a", "hub", {"members": member_refs}),
        *(entity("a", name, {"file": "gs://a/shared"}) for name in members),
        entity("a", "ring", {"next": link("c1")}, "sample_set"),
        *(entity("a", f"c{n}", {"next": link(f"c{n + 1}")}) for n in range(1, 18)),
        entity("a", "c18", {"next": link("ring", "sample_set"), "file": "gs://a/far"}),
    ]
    objects = [stored("gs://a/shared", 5), stored("gs://a/far", 7)]
    data_dir = write_tables(tmp_path, entities=entities, bucket_objects=objects)
    footprint_df = jobs.entity_set_footprint(spark, data_dir).drop(
        "namespace", "name", "entity_type"
    )
    expected = [
        ("ring", 18, 18, 1, 7),
        *((f"set{n}", 12_001, 2, 1, 5) for n in range(4)),
    ]
    assert normalize_rows(footprint_df) == expected
