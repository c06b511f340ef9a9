import datetime as dt
import itertools
import random

import pytest

from alertlake.operators import fulltext, patterns
from alertlake.operators import store as ST
from alertlake.plans import investigation, store
from tests.conftest import data_dir
from tests.oracle import assert_same
from tests.test_plans import _plan

JOBS = [
    "search_details", "exploit_followups", "beacon_candidates", "alert_revision_history", "threat_sequences", "ioc_retro_hunt",
    "search_suggestions", "details_templates",
]
NOON = dt.datetime(2025, 3, 1, 12)
ALERTS = "ingest_seq long, src_ip string, dst_ip string, detected_at timestamp_ntz, threat_category string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, scale):
    d = data_dir(scale)
    assert assert_same(getattr(investigation, name)(spark, d), getattr(investigation, name.upper() + "_SQL"), d) > 0


def test_search_reads_only_the_shelves_of_its_words(spark, scratch_dir):
    details = ["alpha beta", "Beta beta gamma", "", None, "恶意 beta", "delta"]
    alerts = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(details * 2)][:11], "doc_id string, details string")
    index = fulltext.write_index(alerts, f"{scratch_dir}/index")
    hits = fulltext.search(spark, index, "BETA 意 nowhere")
    score = {r.doc_id: r.score for r in hits.collect()}
    assert set(score) == {"d0", "d1", "d4", "d6", "d7", "d10"}
    assert score["d0"] == score["d6"] and score["d4"] == score["d10"] > score["d1"] > score["d0"]
    assert "PartitionFilters: [((shelf" in _plan(hits) and "PushedFilters: [Or" in _plan(hits)
    assert fulltext.search(spark, index, "nowhere ?!").collect() == []
    empty = fulltext.write_index(alerts.limit(0), f"{scratch_dir}/empty")
    assert fulltext.search(spark, empty, "beta").collect() == []


def test_followups_count_both_ends_of_the_span(spark):
    """Made-up alerts on a busy host, many of them exactly one span apart."""
    rng = random.Random(3)
    at = lambda: NOON + dt.timedelta(hours=rng.randint(0, 12) * 6, microseconds=rng.choice([0, 0, 0, 1]))
    rows = [(i, rng.choice(["a", "b", "未知"]), rng.choice(["x", "x", "y", "未知"]), at(), rng.choice(["漏洞利用", "恶意软件", "其他"])) for i in range(300)]
    rows.append((300, "a", "x", None, "恶意软件"))
    got = {tuple(r) for r in patterns.exploit_followups(spark.createDataFrame(rows, ALERTS), 12).collect()}
    expected = set()
    for seq, src, dst, time, kind in rows:
        before = [(t, s) for _, s, d, t, k in rows if k == "漏洞利用" and d == dst != "未知" and time and t and dt.timedelta(0) <= time - t <= dt.timedelta(hours=12)]
        if kind == "恶意软件" and before:
            expected.add((seq, dst, src, time, len(before), max(before)[0], src != "未知" and any(s == src for _, s in before)))
    assert got == expected


def test_a_perfect_timer_has_no_variation(spark):
    """Made-up contacts every 7.3 hours over two weeks, each sent twice, and one pair with too few."""
    rows = [(i, "a", "x", NOON + i * dt.timedelta(hours=7.3), "k") for i in range(50)] * 2 + [(1, "b", "x", NOON, "k")]
    got = patterns.beacon_candidates(spark.createDataFrame(rows, ALERTS)).collect()
    assert [(r.src_ip, r.contacts, r.mean_interval, r.variation) for r in got] == [("a", 50, 26280.0, 0.0)]


def test_current_versions_are_the_store(spark):
    d = data_dir("odd")
    history = investigation.alert_revision_history(spark, d)
    fields = ["doc_id", *ST.S.RAW_FIELDS]
    current = history.where("to_seq is null").select(fields)
    merged = store.ingest_alert_rows(spark, d).select(fields)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_sequences_are_counted_without_storing_pairs_of_alerts(spark):
    rng, start = random.Random(8), dt.datetime(1969, 12, 31, 22)
    # Steps of ten minutes, so that many alerts are exactly an hour apart.
    seen = sorted({(f"10.0.0.{rng.randint(1, 2)}", rng.choice("abc"), start + dt.timedelta(minutes=10 * rng.randint(0, 40))) for _ in range(60)})
    found = patterns.threat_sequences(spark.createDataFrame(seen, "dst_ip string, threat_name string, detected_at timestamp_ntz"))
    hour, expected = dt.timedelta(hours=1), set()
    for a, b in itertools.permutations("abc", 2):
        after = [h for h, n, t in seen if n == a and any(g == h and m == b and t < u <= t + hour for g, m, u in seen)]
        before = [h for h, n, t in seen if n == a and any(g == h and m == b and t - hour <= u < t for g, m, u in seen)]
        if after:
            expected.add((a, b, sum(n == a for _, n, _ in seen), len(after), len(before), len(set(after))))
    assert set(map(tuple, found.collect())) == expected
    assert "Window" not in _plan(found)
