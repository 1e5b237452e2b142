"""A small fleet of workspaces covering edge cases. All data, including corrupt rows, is synthetic."""

from functools import reduce

from tests.build import (
    GIB,
    timestamp_at,
    entity,
    line,
    link,
    bucket_location_row,
    poll,
    row,
    stored,
    submission,
    workspace,
    make_zip,
)

SUBMISSION_ID_1 = "11111111-aaaa-4bbb-8ccc-000000000001"
SUBMISSION_ID_2 = "22222222-aaaa-4bbb-8ccc-000033333333"
# The first eight digits match the last eight of SUBMISSION_ID_2.
SUBMISSION_ID_3 = "33333333-aaaa-4bbb-8ccc-000000000003"
BUCKET_UUID = "44444444-aaaa-4bbb-8ccc-000000000004"
BUCKET_WITH_UUID = f"wk-{BUCKET_UUID}"
COPY_LOG_SUFFIX = ".gsutil_copy_log.csv"

SPECIAL_CHAR_NAMES = [
    "a,b.txt",
    'say "hi".txt',
    '"quoted"',
    "tab\there",
    "back\\slash\\",
    "wild*[card]?%_",
    "double//slash",
    "inner/gs://a/x",
    " padded ",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f9ec.bam",
    "\uff21.bam",
    "line\u2028separator\u0085",
    "long" * 200,
]


def _attribute_value_list(*items):
    return {"itemsType": "AttributeValue", "items": list(items)}


def _entity_reference_list(*items):
    return {"itemsType": "EntityReference", "items": list(items)}


WORKSPACES = [
    workspace(
        "a",
        {
            "description": "gs://a/described",
            "tag:tags": "gs://a/tagged",
            "genome": "gs://a/genome.fa",
            "Genome": "gs://b/shared.bam",
            "listed": ["gs://a/only-in-a-workspace-list"],
            "": None,
            "number": 1.5,
            "flag": False,
            "object": {"k": [1, "x"]},
            "looks_like_list": '["gs://a/no"]',
        },
        tags=["archive", "archive", "Archive", None, "zeta"],
        created_by="x@example.invalid",
    ),
    workspace("b", '{"cut": "gs://b/', tags=["archive ", "archived"]),
    workspace("c", '["gs://c/x"]', tags=[], access_level="NO ACCESS"),
    workspace(
        "a",
        {"up": "gs://c"},
        "other lab",
        bucket="a2",
        tags=["archive"],
        access_level=None,
    ),
    workspace(
        "\u00e9tude 1/%41+", '{"x": "gs://a/x"} trailing', bucket=BUCKET_WITH_UUID
    ),
    workspace("empty", {}, tags=["unlisted"]),
    workspace("idle", tags=["Archive"]),
    workspace("twin"),
    workspace("abroad"),
    workspace("unpolled"),
]

ENTITIES = [
    *[entity("a", "s1", {"reads": "gs://a/kept.bam", "next": link("s2")})] * 3,
    entity(
        "a", "s2", {"twice": ["gs://a/twice", ["gs://a/twice"]], "sample": link("s3")}
    ),
    entity(
        "a",
        "s3",
        {"sample": "gs://a/under-a-type-key", "back": link("all", "sample_set")},
    ),
    entity("a", "s4", '{"k\\u00e9y": "\\u0067s:\\/\\/a\\/caf\\u00e9" ,\n "n": 1.10e2}'),
    entity(
        "a",
        "s5",
        {"mixed": [[], {"in": ["gs://a/closed"]}, None, 1e-7, True, ']{\\"', {}]},
    ),
    entity(
        "a", "s6", {"deep": reduce(lambda acc, n: [n, acc], range(60), ["gs://a/deep"])}
    ),
    entity(
        "a",
        "s7",
        {
            "items": _attribute_value_list(
                "gs://a/item", ["gs://a/inner"], 2, None, "GS://a/x"
            )
        },
    ),
    entity(
        "a",
        "s8",
        {
            "odd": [f"gs://a/{name}" for name in SPECIAL_CHAR_NAMES[::2]],
            "gone": link("no"),
        },
    ),
    entity(
        "a",
        "s9",
        {"text": " gs://a/x", "break": "gs://a/new\r\nline\r", "list": '["gs://a/x"]'},
    ),
    entity(
        "a", "7", {"not_items": {"itemsType": "AttributeValue", "items": "gs://a/x"}}
    ),
    entity(
        "a",
        "all",
        {
            "samples": _entity_reference_list(
                link("s1"), link("s1"), link(7), [link("s4")]
            )
        },
        "sample_set",
    ),
    entity(
        "a",
        "none",
        {"self": link("none", "sample_set"), "list": [link("s1")]},
        "sample_set",
    ),
    entity(
        "a",
        "top",
        {"sets": _entity_reference_list(link("all", "sample_set"))},
        "sample_set_set",
    ),
    entity(
        "a", "r", {"file": "gs://b/shared.bam", "lost": "gs://b/lost"}, "run_settings"
    ),
    entity("a", "s1", {"sample_set": "gs://a/dead.txt"}, "pair", namespace="other lab"),
    entity("b", "s1", '{"cut": ["gs://b/x"'),
    entity("b", "s2", '{"x": "gs://b/x"}}'),
    entity("b", "s3", ""),
    entity("b", "s4", None),
    entity("b", "s5", {}),
    entity("b", "s6", "null"),
    entity(
        "b",
        "s7",
        {
            "blob": {"itemsType": "Blob", "items": ["gs://b/x"]},
            "sample": {"itemsType": 1},
        },
    ),
    entity(
        "b",
        "s8",
        {"null": {"itemsType": None}, "n": {"itemsType": 5}, "l": [{"itemsType": 5}]},
    ),
    entity("b", "broken", "{", "sample_set"),
    entity(
        "deleted",
        "s1",
        {"file": "gs://a/dead.txt", "outside": "gs://elsewhere/x", "bare": "gs://"},
    ),
]

SUBMISSIONS = [
    *[submission("a", SUBMISSION_ID_1)] * 2,
    submission("a", SUBMISSION_ID_2, "Failed"),
    submission("a", SUBMISSION_ID_3, "Aborted"),
    submission("a", "run.[1]"),
    submission("a", "x/y"),
    submission("a", "aaa"),
    submission("a", "\U0001f9ec"),
    submission("a", "no-files"),
    submission("a", "other-labs", namespace="other lab", status="Running"),
    submission("\u00e9tude 1/%41+", BUCKET_UUID),
    submission("deleted", "dead"),
    submission("idle", "old", "done", submitted_at=timestamp_at(days=186)),
]

OBJECTS = [
    *(
        stored(f"gs://a/{name}", size, "same", timestamp_at(size))
        for size, name in enumerate(SPECIAL_CHAR_NAMES)
    ),
    *(stored(f"gs://a/{name}", 7, "same") for name in ("kept.bam", "twice", "deep")),
    *(stored(f"gs://a/{name}", 7, "same") for name in ("item", "inner")),
    *(
        stored(f"gs://a/{name}", 7, "Same")
        for name in ("closed", "described", "under-a-type-key")
    ),
    *(
        stored(f"gs://a/x/{name}")
        for name in ("catalog", "RUN.LOG", "rc", "stdout.txt")
    ),
    *(stored(f"gs://a/x/{name}") for name in ("ipynb", "n.ipynb")),
    *[stored("gs://a/dead.txt", 5 * GIB, "dead", timestamp_at(days=336))] * 3,
    stored("gs://a/", 0),
    stored("gs://a/sub", 3, None, timestamp_at(days=276)),
    stored("gs://a/sub/", 0, "same", timestamp_at(days=1)),
    stored("gs://a/sub/file", None, None, timestamp_at(days=400)),
    stored(f"gs://a/submissions/{SUBMISSION_ID_1}/out.vcf", 100),
    stored(f"gs://a/submissions/{SUBMISSION_ID_1}/{SUBMISSION_ID_1}.bam", 200),
    stored(
        f"gs://a/submissions/{SUBMISSION_ID_1.upper()}/out.md",
        300,
        None,
        timestamp_at(5),
    ),
    stored(f"gs://a/ff{SUBMISSION_ID_2}{SUBMISSION_ID_3[8:]}ff", 400),
    stored("gs://a/submissions/run.[1]/aaaa", 500),
    stored("gs://a/submissions/runx1/", None),
    stored("gs://a/submissions//x"),
    stored("gs://a/submissions/file"),
    stored("gs://a/submissions/other-labs/x/y"),
    stored(f"gs://a/a-to-vault.cold{COPY_LOG_SUFFIX}"),
    stored("gs://a2/dead.txt", 5 * GIB, "dead"),
    stored(f"gs://a2/submissions/{SUBMISSION_ID_1}/out.vcf"),
    stored("gs://b/shared.bam", 10, "m1"),
    stored("gs://b/dead.txt", 10, "m2"),
    stored("gs://c/unsized", None),
    stored(f"gs://{BUCKET_WITH_UUID}/anything"),
    stored("gs://idle/big", 100 * GIB, None, timestamp_at(days=10)),
    stored("gs://twin/big", 100 * GIB, None, timestamp_at(days=10)),
    stored("gs://vault/cold/a/", 0),
    *[stored("gs://vault/cold/a/kept.bam", 10, "m1")] * 2,
    stored("gs://vault/cold/a/sub", 11, "m1"),
    stored("gs://vault/cold/a/twice", 10, "m2"),
    stored("gs://vault/cold/a/deep", None, "m1"),
    stored("gs://vault/cold/a2/x"),
    stored("gs://vault/cold/dead.txt", 1, "other"),
    stored("gs://vault/cold/lab.a.files_to_remove.txt"),
]

_MAIN_LOG_NAME = f"a-to-vault.cold{COPY_LOG_SUFFIX}"
_BAM_COPY = "gs://a/kept.bam", "gs://vault/cold/a/kept.bam"
_ITEM_COPY = "gs://a/item", "gs://vault/cold/a/item"
COPY_LOG = [
    *[line(_MAIN_LOG_NAME, 1, *_BAM_COPY, "error", description="503")] * 2,
    *[line(_MAIN_LOG_NAME, 3, *_BAM_COPY, minute=30, md5="m1")] * 2,
    line(_MAIN_LOG_NAME, 4, *_BAM_COPY, "error", 60.001, description="503"),
    *(
        line(
            _MAIN_LOG_NAME,
            5 + n,
            f"gs://a/{name}",
            f"gs://vault/cold/a/{name}",
            minute=61,
            md5="m1",
        )
        for n, name in enumerate(["sub", "twice", "deep", *SPECIAL_CHAR_NAMES])
    ),
    line(_MAIN_LOG_NAME, 100, *_ITEM_COPY, "ok", description=' a, "b"\r\n\n c\r'),
    line(_MAIN_LOG_NAME, 101, *_ITEM_COPY, "OK ", description="gs://a,\ngs://b"),
    line(_MAIN_LOG_NAME, 102, *_ITEM_COPY, "error", 59.99, description=""),
    line(_MAIN_LOG_NAME, 2**40, "gs://a/item", None, "error", None, source_size=None),
    line(
        _MAIN_LOG_NAME,
        104,
        "gs://a/inner",
        None,
        None,
        None,
        source_size=None,
        bytes_transferred=None,
    ),
    line(
        f"b-to-vault.cold{COPY_LOG_SUFFIX}",
        1,
        "gs://b/dead.txt",
        "gs://vault/x",
        "error",
        1439,
    ),
    line(
        f"b-to-vault.cold{COPY_LOG_SUFFIX}",
        2,
        "gs://b/dead.txt",
        "gs://vault/x",
        minute=None,
    ),
    line(
        f"a2-to-vault.x/y{COPY_LOG_SUFFIX}",
        1,
        "gs://a2/dead.txt",
        None,
        minute=None,
        source_size=None,
    ),
    line(
        f"a2-to-vault.cold{COPY_LOG_SUFFIX}",
        1,
        "/local/file",
        "gs://b",
        bytes_transferred=3,
    ),
    line("odd name/%41+\u00e9=1", 1, "gs://c/1", "gs://c/1", minute=7),
    line("odd name/%41+\u00e9=1", 2, "", "no-scheme", minute=8),
    line("long.csv.2" * 40, 1, "#first", "gs://b/x", description="ends\r"),
    line("", 1, "gs://a/unnamed", "gs://abroad/unnamed"),
    line(
        f"a-from-vault/cold{COPY_LOG_SUFFIX}",
        1,
        "gs://vault/cold/a/sub",
        "gs://a/sub",
        minute=5000,
    ),
    line("tie-2", 1, "gs://vault/cold/a/twice", "gs://b/second", minute=62),
    line("tie-1", 9, "gs://vault/cold/a/twice", "gs://b/shared.bam", minute=62),
    line("tie-1", 1, "gs://vault/cold/a/twice", "gs://b/too-early", minute=61),
    *(
        line("chain", n + 1, f"gs://hop/{n}", f"gs://hop/{n + 1}", minute=n * 7)
        for n in range(37)
    ),
]

AGENDA = [
    row("agenda", *entry)
    for entry in [
        ("a", "vault/cold", "lab", "a"),
        ("gs://a", "gs://vault/cold", "lab", "a"),
        ("a", "vault/cold", "lab", "A"),
        ("a", "vault/cold", None, "a"),
        ("gs://gs://b", "vault/cold", "lab", "b"),
        ("a2", "vault/cold", "other lab", "a"),
        ("a2", "vault/x/y", "other lab", "a"),
        ("c", "c", "lab", "c"),
        ("c", "c/inside", "lab", "c"),
        ("c", "cc", "lab", "c"),
        ("idle", "gs://", "lab", "idle"),
        ("twin", "vault/", "lab", "twin"),
        ("cold/a", "vault", "lab", "a"),
        ("unknown", "v%", "lab", "a"),
        (None, "vault", "lab", "a"),
        ("empty", None, "lab", "empty"),
        (None, None, None, None),
    ]
]

_SAMPLE_RECORDS = [
    f"s{n}\tgs://a/{n % 7}/f{n % 2}" if n % 5 else f"s{n}\t" for n in range(23)
]
_SAMPLES_TSV = "\r\n".join(["id\tfile\tFile", "", *_SAMPLE_RECORDS])
_QUOTED_TSV = b'\nid\t"a\tb"\n"x\n\n""y"""\t 1\textra\n""\n\t\n'
EXPORTS = [
    row("entity_exports", "lab", *export)
    for export in [
        ("a", "sample", 200, _SAMPLES_TSV.encode()),
        ("a", "sample_set", 200, make_zip(sample_set_entity=_QUOTED_TSV)),
        ("a", "sample_set_set", 200, make_zip(sample_set_set_membership=b"id\nx\n")),
        ("a", "run_settings", 200, b"id\tfile\nr\tgs://a/x\n"),
        ("b", "sample", 200, b"id\tfile\ns\t\xff\n"),
        ("b", "sample_set", 200, make_zip(sample_set_entity=b"id\nx\n" * 50)[:60]),
        (
            "b",
            "pair",
            200,
            b"id\tfile\n" + b"".join(b"%d\tf%d\n" % (n, n) for n in range(2_345)),
        ),
        ("c", "sample", 200, None),
        ("c", "pair", 200, b""),
        ("c", "header", 200, b"id\tfile"),
        ("c", "accepted", 204, b"id\tfile\ns\tx\n"),
        ("c", "failed", 404, b'{"message": "made-up error"}'),
        ("deleted", "sample", 200, "id\tfile\n\u00e9\u2028\tgs://a/x\ns2".encode()),
        ("\u00e9tude 1/%41+", "..", 500, b"\x00"),
        ("~/~" + "\u00e9" * 150, "", 500, b"x"),
    ]
]

MANIFEST = [
    *(
        row("table_manifest", "lab", e["name"], e["entity_type"], "file")
        for e in EXPORTS * 2
    ),
    row("table_manifest", "lab", "a", "sample", "File"),
    row("table_manifest", "lab", "a", "sample", "file "),
    row("table_manifest", "lab", "a", "Sample", None),
    row("table_manifest", "other lab", "a", "pair", "file"),
    row("table_manifest", "lab", "a", None, "file"),
    row("table_manifest", None, "a", "sample", "file"),
]

_LISTED_PATHS = [
    *(
        "gs://a/sub",
        "gs://a/sub",
        "gs://a/sub/",
        "gs://a/su",
        "gs://a",
        "gs://a/",
        "gs://a/x",
    ),
    None,
    *(
        "gs://a/double/",
        "gs://a/double//",
        "gs://a/*",
        "GS://A",
        "a/sub",
        "",
        "gs://a/dead.txt",
    ),
    *(
        "gs://b/shared.bam",
        "gs://c/unsized",
        *(f"gs://a/{name}" for name in SPECIAL_CHAR_NAMES),
    ),
]
PATH_LISTS = [
    *(
        row("path_lists", kind, 3 * n + 1, kind, path)
        for kind in ("size", "remove")
        for n, path in enumerate(_LISTED_PATHS)
    ),
    *(row("path_lists", "all", n, "size", "gs://"[:n]) for n in range(2, 6)),
    *(row("path_lists", "long", n * 997, "size", "gs://b") for n in range(2_100)),
    row("path_lists", "blank", 1, "remove", None),
]

POLLS = [
    *[poll("a", 0, 10 * GIB)] * 2,
    poll("a", 30.99, 40 * GIB),
    poll("a", 31, 30 * GIB),
    poll("a", 150, 100 * GIB),
    *[poll("a", 100, 999, 500)] * 2,
    poll("a", 101, None, 500),
    poll("b", 1, 50 * GIB),
    poll("b", 2, GIB),
    poll("b", 3, 77, 404),
    poll("c", 1, 5),
    poll("c", 2, None),
    poll("a", 5, 7 * GIB, 202, "other lab"),
    *(
        poll(name, day, 100 * GIB + 1)
        for name in ("idle", "twin", "abroad")
        for day in (1, 2.5, 9)
    ),
    poll("empty", 1, 0),
    poll("\u00e9tude 1/%41+", 1, 0),
    poll("deleted", 1, 1),
    poll("deleted", 360, 2),
]

TABLES = {
    "workspaces": WORKSPACES,
    "bucket_location": [
        *(bucket_location_row(bucket) for bucket in ("a", "idle", "twin")),
        *(
            bucket_location_row(bucket, "US-CENTRAL1", "region")
            for bucket in ("vault", "empty", "a2")
        ),
        bucket_location_row("b", None, "region"),
        bucket_location_row(BUCKET_WITH_UUID, "US", None),
        bucket_location_row("abroad", "us", "dual-region"),
    ],
    "bucket_usage": POLLS,
    "entities": ENTITIES,
    "submissions": SUBMISSIONS,
    "bucket_objects": OBJECTS,
    "copy_log": COPY_LOG,
    "agenda": AGENDA,
    "table_manifest": MANIFEST,
    "entity_exports": EXPORTS,
    "path_lists": PATH_LISTS,
    "fleet_config": [
        *(
            row("fleet_config", "namespaces", n, name)
            for n, name in enumerate(["lab", "lab", "Lab"])
        ),
        *(
            row("fleet_config", "tags", -n, tag)
            for n, tag in enumerate(
                ["archive", "un.used`", "Archive", "archived", "archive"]
            )
        ),
    ],
}
