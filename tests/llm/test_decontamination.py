import random
import re

from pyspark.sql import functions as F

from alertlake.llm import decontamination as D


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items, window):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_matches_equal_trying_every_place(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_WORDS", 60)  # several blocks of items
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["The", "of", "and", "é", "x1", "b-c", "q"]) for _ in range(n))
    items = [(str(i), some(rng.choice([0, 3, 9, 10, 14, 40]))) for i in range(12)] + [("null", None), ("again", None)]
    texts = [None, "", "...", "short"] + [some(rng.randint(0, 80)) for _ in range(40)]
    for _ in range(30):
        item = rng.choice(items)[1] or ""
        texts.append(some(rng.randint(0, 30)) + " | " + item.upper().replace(" ", ", ") + " " + some(5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("matches", F.lit(1))
    got = D.with_matches(docs, spark.createDataFrame(items, "item_id string, text string")).select(
        "row.doc_id", "n_words", D.n_words_hit().alias("hit"), F.sort_array(F.array_distinct("matches.item_id")).alias("items")
    )
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in got.collect()} == {
        i: _brute(t, items, 10) for i, t in enumerate(texts)
    }


def test_copied_passage_is_one_match_and_its_document_goes(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"start {passage[4:]} end"), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    match = D.with_matches(docs, items).where("row.doc_id = 1").first().matches
    assert [tuple(m) for m in match] == [(1, 59, "7", 1)] or [tuple(m) for m in match] == [(2, 58, "7", 2)]
    assert [r.doc_id for r in D.clean_documents(docs, items).collect()] == [2]
    assert D.clean_documents(docs, items.limit(0)).count() == 2
    assert D.clean_documents(docs.limit(0), items).columns == docs.columns
