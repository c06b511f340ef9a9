import random

from alertlake.llm import language_id as L

#: Common words to make up texts from.
WORDS = {
    "en": "the of and to that with this from have which their would there".split(),
    "de": "der die und nicht mit sich auf eine auch werden nach einer über".split(),
    "fr": "le les des une dans pour qui avec sont cette mais être où".split(),
    "es": "el los las una por con para como más pero sus este también".split(),
}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(WORDS[x]) for _ in range(rng.randint(5, 60))), x) for i, x in enumerate([*WORDS] * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = L.trained(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 %", "en"), (902, "", None)], docs.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in L.predicted(docs.where("doc_id >= 200").union(odd), model).collect()}
    assert [got.pop(i) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert sum(got[i][0] == x for i, _, x in rows[200:]) >= 0.97 * len(got)
    assert all(0 <= s <= 1 for _, s in got.values())
    assert L.trained(docs.limit(0)) is None
    assert L.predicted(docs.limit(2), None).first().lang_pred == "und"


def test_texts_without_letters_teach_nothing(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(WORDS[x]) for _ in range(20)), x) for i, x in enumerate([*WORDS] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(901, "", "en"), (902, "½ ² ① Ⅷ", "fr"), (903, "12", "xx")] * 2, docs.schema)
    got = L.predicted(docs.union(odd), L.trained(docs.union(odd))).collect()
    assert [(r.lang_pred, r.score) for r in got if r.doc_id > 900] == [("und", 0.0)] * 6
    langs = {i: x for i, _, x in rows}
    assert sum(r.lang_pred == langs.get(r.doc_id) for r in got) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in got)
