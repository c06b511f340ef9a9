"""Attack patterns over time: break-ins that follow exploits, threats that follow one another, hosts that call home on a timer.

All compare alerts with others of the same host or pair of hosts. Time is cut
into pieces first, so a busy host is spread over as many tasks as it has
pieces, and running figures replace comparisons of single alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions import columns as C

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    """Wall-clock time as microseconds, without any time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(time))


def exploit_followups(df: DataFrame, hours: int = 24) -> DataFrame:
    """Malware alerts on hosts that drew an exploit at most ``hours`` before (both ends included).

    ``df`` holds cleaned alerts with ``ingest_seq``. Per malware alert: how many
    exploits precede it, when the latest one came, and whether one of them has
    its (known) source. Time is cut into pieces of ``hours``; an exploit also
    counts in the piece after its own, so each piece can be judged alone. In a
    piece, the exploits up to the alert less those before the span are the
    ones inside it, both read off one running count.
    """
    span = hours * 3_600_000_000
    rows = df.where(F.col("detected_at").isNotNull() & (F.col("dst_ip") != S.UNKNOWN_IP)).withColumn("at", _micros("detected_at"))
    piece = F.floor(F.col("at") / span)
    columns = ["dst_ip", "src_ip", "at"]
    exploits = rows.where(F.col("threat_category") == S.CATEGORY_LABELS["exploit"]).select(
        *columns, F.explode(F.array(piece, piece + 1)).alias("piece"), F.lit(1).alias("step"), F.lit(1).alias("exploit"),
        F.col("at").alias("exploit_at"), F.lit(None).cast("long").alias("ingest_seq"),
    )
    # Each malware alert looks twice: before all exploits at the start of its span, and after those at its own time.
    looks = F.explode(F.array(F.struct((F.col("at") - span).alias("at"), F.lit(0).alias("step")), F.struct("at", F.lit(2).alias("step"))))
    malware = rows.where(F.col("threat_category") == S.CATEGORY_LABELS["malware"]).select(
        "dst_ip", "src_ip", piece.alias("piece"), "ingest_seq", looks.alias("look")
    ).select("dst_ip", "src_ip", "look.at", "piece", "look.step", F.lit(0).alias("exploit"), F.lit(None).cast("long").alias("exploit_at"), "ingest_seq")
    so_far = Window.partitionBy("dst_ip", "piece").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("dst_ip", "piece", "src_ip").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    seen = exploits.unionByName(malware).withColumns({
        "count": F.sum("exploit").over(so_far), "last": F.max("exploit_at").over(so_far), "last_same": F.max("exploit_at").over(same),
    })
    found = seen.where("exploit = 0").groupBy("ingest_seq", "dst_ip", "src_ip").agg(
        F.max("at").alias("at"), F.sum(F.when(F.col("step") == 2, F.col("count")).otherwise(-F.col("count"))).alias("exploits"),
        F.max("last").alias("last"), F.max("last_same").alias("last_same"),
    ).where("exploits > 0")
    as_time = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.expr(_EPOCH))
    same_source = (F.col("src_ip") != S.UNKNOWN_IP) & F.coalesce(F.col("last_same") >= F.col("at") - span, F.lit(False))
    return found.select(
        "ingest_seq", "dst_ip", "src_ip", as_time("at").alias("detected_at"), "exploits", as_time("last").alias("last_exploit_at"),
        same_source.alias("same_source"),
    )


def beacon_candidates(df: DataFrame, min_contacts: int = 10) -> DataFrame:
    """How evenly spaced the alerts of each pair of known hosts are, for pairs with enough distinct times.

    Intervals are taken inside each day of a pair, and from the last time of a
    day to the first of its next one. Their mean and deviation then come from
    an aggregation that Spark merges over tasks, so one busy pair is many small
    pieces of work. variation is 0 for a perfect timer.
    """
    known = (F.col("src_ip") != S.UNKNOWN_IP) & (F.col("dst_ip") != S.UNKNOWN_IP) & F.col("detected_at").isNotNull()
    times = df.where(known).select("src_ip", "dst_ip", F.to_date("detected_at").alias("day"), "detected_at", _micros("detected_at").alias("at")).distinct()
    pair = ["src_ip", "dst_ip"]
    before = F.lag("at").over(Window.partitionBy(*pair, "day").orderBy("at"))
    inside = times.select(*pair, (F.col("at") - before).alias("interval"), F.lit(1).alias("contacts"), "detected_at")
    days = times.groupBy(*pair, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    night = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("day"))
    between = days.select(*pair, night.alias("interval"), F.lit(0).alias("contacts"), F.lit(None).cast("timestamp_ntz").alias("detected_at"))
    seconds = F.col("interval") / 1e6
    found = inside.unionByName(between).groupBy(*pair).agg(
        F.sum("contacts").alias("contacts"), F.min("detected_at").alias("first_seen"), F.max("detected_at").alias("last_seen"),
        F.avg(seconds).alias("mean_interval"), F.stddev_pop(seconds).alias("deviation"),
    ).where(F.col("contacts") >= max(2, min_contacts))
    return found.select(*pair, "contacts", "first_seen", "last_seen", "mean_interval", (F.col("deviation") / F.col("mean_interval")).alias("variation"))


def threat_sequences(df: DataFrame, minutes: int = 60) -> DataFrame:
    """Which threats follow which on the same known host within ``minutes``, and how often the order is the other way round.

    Time is cut into pieces of ``minutes``. Inside a piece everything later is near
    enough, and in the next one only the first time of a name counts. So four
    times per host, piece and name answer for all its alerts there. Each alert
    meets them in a join and is counted at once; the pairs are never stored.
    """
    known = F.col("detected_at").isNotNull() & F.col("threat_name").isNotNull() & (F.col("dst_ip") != S.UNKNOWN_IP)
    span, cell = minutes * 60_000_000, ["dst_ip", "piece"]
    seen = df.where(known).select("dst_ip", F.col("threat_name").alias("threat"), _micros("detected_at").alias("at")).distinct()
    seen = seen.withColumn("piece", F.expr(f"(at - pmod(at, {span}L)) div {span}L"))

    ends = seen.groupBy(*cell, F.col("threat").alias("other")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    told = lambda piece, *times: F.struct(piece.alias("piece"), *[t.alias(n) for t, n in zip(times, ("first", "last", "next", "previous"))])
    here, first, last = F.col("piece"), F.col("first"), F.col("last")
    around = F.array(told(here, first, last, none, none), told(here - 1, none, none, first, none), told(here + 1, none, none, none, last))
    times = ends.select("dst_ip", "other", F.inline(around)).groupBy(*cell, "other").agg(*[F.max(c).alias(c) for c in ("first", "last", "next", "previous")])

    after = (F.col("last") > F.col("at")) | (F.col("next") <= F.col("at") + span)
    before = (F.col("first") < F.col("at")) | (F.col("previous") >= F.col("at") - span)
    pair = ["threat", "other"]
    hosts = seen.join(times, cell).where("threat <> other").groupBy(*pair, "dst_ip").agg(
        F.count_if(after).alias("followed"), F.count_if(before).alias("preceded")
    )
    pairs = hosts.groupBy(*pair).agg(
        F.sum("followed").alias("followed"), F.sum("preceded").alias("preceded"), F.count_if(F.col("followed") > 0).alias("targets")
    )
    total = seen.groupBy("threat").agg(F.count(F.lit(1)).alias("occurrences"))
    return pairs.where("followed > 0").join(total, "threat").select(
        F.col("threat").alias("first_threat"), F.col("other").alias("next_threat"), "occurrences", "followed", "preceded", "targets"
    )


def earlier_involvement(df: DataFrame, store: DataFrame, threshold: int = S.CRITICAL_THRESHOLD) -> DataFrame:
    """Stored alerts that involved an indicator before a critical alert of ``df`` first reported it.

    A stored alert involves an indicator as its source, its destination or in its
    details; found_in says which. One row per indicator and stored alert.
    """
    critical = df.where((F.col("severity") <= threshold) & F.col("ioc").isNotNull() & F.col("detected_at").isNotNull())
    known = critical.groupBy("ioc").agg(F.min("detected_at").alias("known_from"))
    address = lambda c: F.nullif(C.extract_ip(c), F.lit(S.UNKNOWN_IP))
    sides = {"src_ip": address("src_ip"), "dst_ip": address("dst_ip"), "details": C.extract_ioc("details")}
    rows = store.where("detected_at is not null").select("doc_id", "detected_at", *[c.alias(name) for name, c in sides.items()])
    involved = rows.withColumn("ioc", F.explode(F.array_distinct(F.array_compact(F.array(*sides)))))
    found_in = F.array_compact(F.array(*[F.when(F.col(name) == F.col("ioc"), F.lit(name)) for name in sides]))
    return involved.join(known, "ioc").where("detected_at < known_from").select("ioc", "doc_id", "detected_at", "known_from", found_in.alias("found_in"))
