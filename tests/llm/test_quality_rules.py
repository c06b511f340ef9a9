import random
import re
from collections import Counter

from alertlake.llm import quality_rules as Q


def _counts(text):
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def _clean(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "to"] + [f"wor{chr(97 + i)}d" for i in range(20)]) for _ in range(n))


def test_counts_equal_word_by_word_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t\x0b", "one", "a b c d e", "a b c d e a b c d e", "x " * 30, "é 日本 𝒳 #|< > \n\n a\n a\na\n"]
    texts += [" ".join(rng.choice("abcdef") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["line one here\n" * 4 + _clean(rng, 40), _clean(rng, 30_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang", "1 words")
    got = {r.doc_id: tuple(r)[1:7] for r in Q.quality_report(docs).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_very_long_repeated_texts_fail_without_overflow(spark):
    counted = spark.sql("""
        SELECT 150000000 n_words, 150000000 n_repeat_words, 1L n_chars_all, 1L word_chars, 0L c_upper, 0L c_digits, 0L c_marks,
               0L c_symbols, 'en' lang, array(0) n_common, array(1D, 0D) language_words,
               array(0D, 0D, 0D, 0D, 0D, 1D) language_classes, array(0D, 0D, 0D, 0D, 0D, 1D) all_classes""")
    assert Q.with_verdict(counted).first().base_failed


def test_debris_goes_and_clean_texts_stay(spark):
    rng = random.Random(6)
    rows = [(i, _clean(rng, 200), "en") for i in range(50)]
    rows += [(100, " ".join(w + "&&&" for w in _clean(rng, 200).split()), "en"), (101, _clean(rng, 200), None)]
    rows += [(102, "word list of few words &&& *** and little else here ok", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in Q.quality_report(docs).where("not kept").collect()} == {100}
    assert Q.good_documents(docs).count() == 52
    assert Q.good_documents(docs).columns == docs.columns


def test_no_known_language_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k", "xx")], "doc_id long, text string, lang string")
    assert Q.quality_report(docs).first().kept
    assert Q.quality_report(docs.limit(0)).count() == 0


def test_clean_texts_of_any_language_stay_and_their_debris_goes(spark):
    rng = random.Random(7)
    own = {"en": "the of and to in is that it".split(), "it": "di che e il la per un non".split(), "pl": "i w nie na z do to się".split()}
    text = lambda lang, common=0.4: " ".join(
        rng.choice(own[lang]) if rng.random() < common else "".join(rng.choices("abcdefghilmnoprstu", k=7)) for _ in range(140)
    )
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en"] * 60 + ["it"] * 20 + ["pl"] * 20)]
    rows += [(100, text("it", 0), "it"), (101, text("pl", 0), "pl"), (102, text("it", 0), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in Q.quality_report(docs).where("not kept").collect()} == {100, 101}
