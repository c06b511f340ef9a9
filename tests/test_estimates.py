import math

import pytest

from alertlake.plans import analysis
from alertlake.plans.cleaning import CLEANED_ALERTS_SQL
from tests.conftest import data_dir
from tests.oracle import duck_rows


def _exact(sql_body, d):
    return duck_rows(f"WITH cleaned AS ({CLEANED_ALERTS_SQL})\n{sql_body}", d)[1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_sources_daily_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = dict(_exact(
        "SELECT event_date, count(DISTINCT src_ip) FROM cleaned "
        "WHERE detected_at IS NOT NULL AND src_ip <> '未知' GROUP BY 1", d))
    got = {r[0]: r[1] for r in analysis.approx_distinct_sources_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_iocs_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = dict(_exact(
        "SELECT protocol, count(DISTINCT ioc) FROM cleaned WHERE ioc IS NOT NULL AND protocol IS NOT NULL GROUP BY 1 "
        "UNION ALL SELECT NULL, count(DISTINCT ioc) FROM cleaned WHERE ioc IS NOT NULL", d))
    got = {r[0]: r[1] for r in analysis.approx_distinct_iocs(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    d = data_dir(scale)
    n = _exact("SELECT count(*) FROM cleaned", d)[0][0]
    counts = dict(_exact("SELECT src_ip, count(*) FROM cleaned WHERE src_ip <> '未知' GROUP BY 1", d))
    got = {r[0]: r[1] for r in analysis.approx_top_sources(spark, d).collect()}
    for ip, c in counts.items():
        if c > 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.05 * counts[ip]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_source_count_quantiles_rank_bounds(spark, scale):
    d = data_dir(scale)
    counts = sorted(c for _, c in _exact(
        "SELECT src_ip, count(*) FROM cleaned WHERE src_ip <> '未知' GROUP BY 1", d))
    m = len(counts)
    got = {r[0]: r[1] for r in analysis.approx_source_count_quantiles(spark, d).collect()}
    assert got[1.0] == counts[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert ranks, q
        assert any(abs(r - q * m) <= 0.01 * m + 1 for r in ranks), q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_rows(spark, scale):
    d = data_dir(scale)
    strata = dict(_exact("SELECT severity, count(*) FROM cleaned WHERE severity IS NOT NULL GROUP BY 1", d))
    sev_of = dict(_exact("SELECT ingest_seq, severity FROM cleaned", d))
    rows = analysis.stratified_alert_sample(spark, d).collect()
    seqs = [r[0] for r in rows]
    assert len(seqs) == len(set(seqs))
    per = {}
    for seq, sev in rows:
        assert sev_of[seq] == sev
        per[sev] = per.get(sev, 0) + 1
    for sev, s in strata.items():
        got = per.get(sev, 0)
        assert abs(got - 0.01 * s) <= 3 * math.sqrt(0.01 * 0.99 * s) + 1
    again = sorted(r[0] for r in analysis.stratified_alert_sample(spark, d).collect())
    assert again == sorted(seqs)


def _components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for v in members:
            out[v] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ip_graph_components_match_union_find(spark, scale):
    d = data_dir(scale)
    pairs = _exact("SELECT src_ip, dst_ip FROM cleaned", d)
    vertices = {x for p in pairs for x in p if x != "未知"}
    edges = [(a, b) for a, b in pairs if a != "未知" and b != "未知" and a != b]
    expected = _components(edges, vertices)
    got = {r[0]: (r[1], r[2]) for r in analysis.ip_graph_components(spark, d).collect()}
    assert got == expected


def test_category_classifier_beats_majority_on_held_out_rows(spark):
    from alertlake.operators import learning as L
    from alertlake.sources.tables import raw_alert_rows

    raw = raw_alert_rows(spark, data_dir("sf0.01"))
    labelled = raw.where(raw.threat_category.isin("tor-network-traffic", "weird-behavior", "malware", "exploit", "phishing"))
    train = labelled.where("pmod(ingest_seq, 5) <> 0")
    test = labelled.where("pmod(ingest_seq, 5) = 0")
    model = L.train_category_model(train)
    scored = L.predict_categories(model, L.labelled(test)).join(
        test.select("ingest_seq", "threat_category"), "ingest_seq")
    total = scored.count()
    correct = scored.where("predicted_category = threat_category").count()
    majority = max(r[1] for r in test.groupBy("threat_category").count().collect())
    assert total == test.count()
    assert correct / total > majority / total
