"""Release selection: manifests, run order, release pairs and the gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from releasegate.functions.manifest import manifest_suffix, manifest_table_list, table_suffix, with_manifest_names
from releasegate.operators import releases as R
from releasegate.sources.registry import normalize_registry
from tests import brute

MANIFESTS = [
    ('{"z":"T_20240201","a":"U_20240101"}', ["T_20240201", "U_20240101"], "20240201"),
    ("{'z': 'T_20240201'}", ["T_20240201"], "20240201"),
    ('["PLANS","T_202402"]', ["PLANS", "T_202402"], "202402"),
    ('{"g":{"z":"T_20240201"}}', ["T_20240201"], "20240201"),
    ('[{"z":"T_20240201"}]', ["T_20240201"], "20240201"),
    ('"T_20240201"', ["T_20240201"], "20240201"),
    ("T_20240201", [], "20240201"),
    ('["T_v2"]', ["T_v2"], "v2"),
    ('["MEDICAL_EVENTS"]', ["MEDICAL_EVENTS"], "EVENTS"),
    ('{"my_key":"PLANS"}', ["PLANS"], None),
    ("('T_1','U_2')", [], None),
    ("T_", [], None),
    ("", [], None),
    (None, [], None),
    ("n/a", [], None),
    ("{}", [], None),
    ('["a_1","b_2",]', [], None),
    ('{"a": 1, "b": "T_2", "c": null, "d": {"e": {"f": "DEEP_3"}, "g": "G_4"}}', ["T_2", "G_4"], "2"),
    ('[1, "A_3", ["B_4"], {"k": "K_5"}]', ["A_3", "K_5"], "3"),
    ('{\n  "inpt": "INPATIENT_EVENTS_20250517",\n  "rx": "PHARMACY_EVENTS_20250517"\n}',
     ["INPATIENT_EVENTS_20250517", "PHARMACY_EVENTS_20250517"], "20250517"),
    ('["T_a-b", "U_20240101"]', ["T_a-b", "U_20240101"], None),
    ('{"a":"x_1","a":"y_2"}', ["y_2"], "2"),
    ('["T_1"]] junk', [], None),
    ('{"a":"T_1"}]', [], None),
    ('"T_1"]', [], None),
]


def test_manifest_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MANIFESTS], "t string")
    out = with_manifest_names(df, "t").select(
        "t",
        "names",
        manifest_suffix("t", "names").alias("suffix"),
        manifest_table_list("names").alias("tables"),
    ).collect()
    got = {r["t"]: (list(r["names"]), r["suffix"], r["tables"]) for r in out}
    for text, names, suffix in MANIFESTS:
        assert got[text][0] == names, text
        assert got[text][1] == suffix, text
        assert got[text][2] == ",".join(names), text
        assert brute.names(text) == names, text
        assert brute.manifest_suffix(text) == suffix, text


def test_table_suffix(spark):
    cases = [("T_20240201", "20240201"), ("T_v2", "v2"), ("MEDICAL_EVENTS", "EVENTS"),
             ("PLANS", None), ("T_", None), (None, None), ("a_b_c", "c")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "n string")
    got = {r["n"]: r["s"] for r in df.select("n", table_suffix("n").alias("s")).collect()}
    assert got == dict(cases)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_manifests_match_brute_force(spark, which, request):
    runs = spark.read.parquet(f"{request.getfixturevalue(which)}/cohort_runs.parquet")
    rows = with_manifest_names(runs.select("table_info")).select(
        "table_info", "names", manifest_suffix("table_info", "names").alias("suffix")
    ).collect()
    for r in rows:
        assert list(r["names"]) == brute.names(r["table_info"]), r["table_info"]
        assert r["suffix"] == brute.manifest_suffix(r["table_info"]), r["table_info"]


def _runs(spark, spec):
    """Runs written as 'status:suffix', newest first; '-' is no suffix."""
    rows = []
    base = dt.datetime(2024, 6, 1)
    for i, item in enumerate(spec):
        status, suffix = item.split(":")
        info = None if suffix == "-" else f'["T_{suffix}"]'
        rows.append(("DB", 100 - i, status, info, base - dt.timedelta(days=i)))
    return spark.createDataFrame(rows, "database string, cohort_id bigint, status string, table_info string, run_start_time timestamp")


@pytest.mark.parametrize(
    "history, review, baseline",
    [
        (["QA:3", "ARCHIVED:2", "LATEST:1"], "3", "1"),
        (["QA:3", "LATEST:-", "LATEST:1"], "3", "1"),
        (["QA:3", "QA:2", "ARCHIVED:1"], "3", "2"),
        (["QA:3", "QA:-", "ARCHIVED:1"], "3", "1"),
        (["QA:3"], "3", None),
        (["QA:-", "LATEST:1"], None, "1"),
        ([" QA :3", "LATEST:1"], "3", "1"),
    ],
)
def test_release_pairs(spark, history, review, baseline):
    row = R.resolve_release_pair(_runs(spark, history)).collect()[0]
    assert (row["review_suffix"], row["baseline_suffix"]) == (review, baseline)


def _registry(spark, rows):
    return normalize_registry(spark.createDataFrame(rows, "Database string, Schema string, Fabric string, Status string, Email string"))


@pytest.mark.parametrize(
    "history, outcome",
    [
        (["LATEST:3", "QA:2"], "SKIPPED_RELEASED"),
        (["qa:3", "LATEST:1"], "SKIPPED_RELEASED"),
        ([], "NO_METADATA"),
        (["QA:3"], "ERROR_SUFFIX"),
        (["QA:3", "LATEST:1"], "READY"),
    ],
)
def test_gate_outcomes(spark, history, outcome):
    registry = _registry(spark, [("DB", "S1", "plaid", "", "a@example.com"), ("DB", "S1", "plaid", None, None)])
    runs = _runs(spark, history) if history else _runs(spark, ["QA:1"]).limit(0)
    rows = R.gate_datasets(R.pending_datasets(registry), runs).collect()
    assert len(rows) == 1 and rows[0]["outcome"] == outcome


def test_pending_and_force(spark):
    registry = _registry(spark, [
        ("A", "1", None, "QA done", None), ("A", "2", None, " qa DONE\t", None),
        ("A", "3", None, "QA_done", None), ("A", "4", None, None, None), ("A", "5", None, "Released", None),
    ])
    kept = sorted(r["Schema"] for r in R.pending_datasets(registry).collect())
    assert kept == ["3", "4", "5"]
    assert R.pending_datasets(registry, force=True).count() == 5


def test_normalize_profile(spark):
    labels = ["plaid", " KRD ", "Houndstooth", "encounters+", "PLAID\t", "other", "", None, "encounters +", " HT", "claims_v2"]
    registry = _registry(spark, [("D", str(i), f, "", "") for i, f in enumerate(labels)])
    got = {r["schema"]: r["profile"] for r in R.normalize_profile(registry).collect()}
    expected = ["plaid", "krd", "ht", "ht", "plaid", "other", None, None, "encounters +", "ht", "claims_v2"]
    assert [got[str(i)] for i in range(len(labels))] == expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_gate_matches_brute_force(spark, which, request):
    directory = request.getfixturevalue(which)
    from releasegate.sources.registry import read_registry

    registry = read_registry(spark, f"{directory}/qa_registry.parquet")
    runs = spark.read.parquet(f"{directory}/cohort_runs.parquet")
    pending = R.pending_datasets(registry)
    dbs = {r["Database"] for r in registry.collect()}
    history = [r.asDict() for r in runs.collect() if r["database"] in dbs]
    expected = brute.gate([r.asDict() for r in pending.collect()], history)
    got = {
        (r["database"], r["schema"]): (r["outcome"], r["newest_cohort_id"], r["previous_cohort_id"],
                                        r["review_suffix"], r["baseline_suffix"])
        for r in R.gate_datasets(pending, runs.join(registry.select(F.col("Database").alias("database")).distinct(), "database", "left_semi")).collect()
    }
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_release_pairs_match_brute_force(spark, which, request):
    runs = spark.read.parquet(f"{request.getfixturevalue(which)}/cohort_runs.parquet")
    by_db = {}
    for r in runs.collect():
        by_db.setdefault(r["database"], []).append(r.asDict())
    expected = {db: brute.release_pair(rs) for db, rs in by_db.items()}
    expected = {db: v for db, v in expected.items() if v is not None}
    got = {
        r["database"]: (r["review_suffix"], r["baseline_suffix"], r["review_cohort_id"], r["baseline_cohort_id"])
        for r in R.resolve_release_pair(runs).collect()
    }
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_manifest_jobs_match_brute_force(spark, which, request):
    from releasegate import jobs

    directory = request.getfixturevalue(which)
    runs = spark.read.parquet(f"{directory}/cohort_runs.parquet").collect()
    expected_lists = sorted(((r["database"], r["cohort_id"], ",".join(brute.names(r["table_info"]))) for r in runs), key=repr)
    got_lists = sorted((tuple(r) for r in jobs.manifest_table_list(spark, directory).collect()), key=repr)
    assert got_lists == expected_lists
    expected_names = sorted(
        ((r["database"], r["cohort_id"], i, n, brute.table_suffix(n))
         for r in runs for i, n in enumerate(brute.names(r["table_info"]), start=1)),
        key=repr,
    )
    got_names = sorted((tuple(r) for r in jobs.table_suffix(spark, directory).collect()), key=repr)
    assert got_names == expected_names


def test_text_after_the_first_value_spoils_a_manifest(spark):
    # Made up for this test: damaged manifests.
    rows = [('["T_1"] junk',), ('{"a":"T_1"}{"b":"U_2"}',), ('"T_1","U_2"',), (' ["T_1"] ',), ("{'a': 'T_1'}",)]
    found = with_manifest_names(spark.createDataFrame(rows, "table_info string")).collect()
    assert [r["names"] for r in found] == [[], [], [], ["T_1"], ["T_1"]]
