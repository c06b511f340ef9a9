"""Quality rules: length, repetition, and how far a text's histograms lie from its language.

Each text gets two histograms: character classes, and the commonest words of
its own language against all other words. Both the common words and the
reference histograms come from all documents that carry the language. A text
whose Jensen-Shannon distance to its reference is large (markup debris, tables,
word lists) is rejected.
Texts under a minimum length are never judged by a histogram, since a few words
say little about a distribution.

References are a small table with one row per language, joined to the texts by
language. So a text costs the same however many languages there are, and Spark
sends the table to every task as long as it is small.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.llm.storage import written

#: How many of its commonest words a language's histogram has.
COMMON_WORDS = 12
#: Character classes by what a class leaves out; white space and other characters (mostly letters) follow from the totals.
CLASSES = {
    "upper": "[^A-Z]+",
    "digits": "[^0-9]+",
    "marks": r"[^.,;:!?'\"()\-]+",
    "symbols": "[^#*$%&|<>]+",
}
_BLANKS = "\t\n\x0b\x0c\r"


def _numbered(expr: Column, name: str) -> Column:
    return expr.cast("long").alias(name)


def _words() -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), _BLANKS, " " * len(_BLANKS)), " "), "")


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common, common_n): the commonest words of each language of ``docs`` (text, lang) and how often each occurs."""
    counts = docs.where("lang is not null").select("lang", F.explode(_words()).alias("word")).groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top")
    )
    return top.select("lang", F.col("top.word").alias("common"), F.col("top.n").alias("common_n"))


def with_counts(df: DataFrame) -> DataFrame:
    """Add the counts that the rules use to a table with columns ``text`` (null: no words) and ``common`` (words to count, or null).

    Steps are separate projections over arrays of the row, so each array is
    built once; positions inside a text come from sorting, which keeps very
    long texts linear but for the sort.
    """
    text = F.coalesce("text", F.lit(""))
    df = df.withColumns({
        "words": _words(),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_chars_all": F.length(text),
        **{f"c_{name}": F.length(F.regexp_replace(text, others, "")) for name, others in CLASSES.items()},
    })
    df = df.withColumns({
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        # Each common word of the text between two spaces of its own, so that counting is a plain text search.
        "used": F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: F.array_contains("common", w)), "  "), F.lit(" ")),
        "h1": F.transform("words", lambda w: F.xxhash64(w)),
    })
    # Hashes of five-word windows, from pairs and fours.
    df = df.withColumn("h2", _windows("h1", "h1", 2, width=2))
    df = df.withColumn("h4", _windows("h2", "h2", 3, width=4))
    df = df.withColumn("h5", _windows("h4", "h1", 5, width=5))
    # Windows found more than once, by sorting (hash, position) and comparing neighbours.
    df = df.withColumn("placed", F.when(
        F.size(F.array_distinct("h5")) < F.size("h5"),
        F.sort_array(F.transform("h5", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    same = F.zip_with(
        F.slice("placed", 1, F.greatest(F.size("placed") - 1, F.lit(0))),
        F.slice("placed", 2, F.greatest(F.size("placed") - 1, F.lit(0))),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")),
    )
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(same))))
    steps = F.zip_with(
        F.slice("starts", 1, F.greatest(F.size("starts") - 1, F.lit(0))),
        F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))),
        lambda a, b: F.least(b - a, F.lit(5)),
    )
    df = df.withColumn("n_repeat_words", F.coalesce(5 + F.aggregate(steps, F.lit(0), lambda total, n: total + n), F.lit(0)))
    df = df.withColumn("n_common", F.transform("common", lambda w: (
        (F.length("used") - F.length(F.replace("used", F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2)
    ).cast("int")))
    return df.drop("words", "lines", "common", "used", "h1", "h2", "h4", "h5", "placed", "starts")


def _windows(left: str, right: str, start: int, width: int) -> Column:
    """Hashes of windows ``width`` words wide: each window of ``left`` with the one of ``right`` from ``start`` on."""
    n = F.greatest(F.size("h1") - width + 1, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, start, n), lambda a, b: F.xxhash64(a, b))


def _classes() -> list[Column]:
    named = [F.col(f"c_{name}") for name in CLASSES]
    return [*named, F.col("n_chars_all") - F.col("word_chars"), F.col("word_chars") - reduce(add, named)]


def _shares(bins: Column) -> Column:
    """A histogram as shares; all 0 if it is empty."""
    bins = F.transform(bins, lambda b: F.greatest(b, F.lit(0)).cast("double"))
    return F.transform(bins, lambda b: b / F.greatest(F.aggregate(bins, F.lit(0.0), lambda total, n: total + n), F.lit(1.0)))


def _word_bins(common: str) -> Column:
    """Counts of the common words, and of all others."""
    others = F.col("n_words") - F.aggregate(common, F.lit(0).cast("long"), lambda total, n: total + n)
    return F.concat(F.col(common).cast("array<long>"), F.array(others))


def with_references(counted: DataFrame, common: DataFrame) -> DataFrame:
    """Add the reference histograms of each row's language (``language_classes``, ``language_words``) and of all rows (``all_classes``).

    Rows without a language share one reference for characters, and have none for words.
    """
    names = [f"s{i}" for i in range(len(_classes()))]
    sums = counted.groupBy("lang").agg(*[F.sum(c).alias(n) for c, n in zip(_classes(), names)], F.sum("n_words").alias("n_words"))
    sums = written(sums.join(common, "lang", "left"), "quality-rules")
    known = sums.select(
        F.col("lang").alias("known"), _shares(F.array(*names)).alias("language_classes"), _shares(_word_bins("common_n")).alias("language_words")
    )
    total = sums.agg(*[F.sum(n).alias(n) for n in names]).select(_shares(F.array(*names))).first()[0]
    return counted.join(written(known, "quality-rules"), F.col("lang").eqNullSafe(F.col("known")), "left").drop("known").withColumn(
        "all_classes", F.array(*[F.lit(x or 0.0) for x in total])
    )


def distance(bins: str, reference: str) -> Column:
    """Jensen-Shannon distance (0 to 1) between two columns of shares; null if one is."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    terms = F.zip_with(bins, reference, term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2, F.when(F.col(reference).isNotNull(), 0.0)))


def with_verdict(
    referred: DataFrame,
    max_class_distance: float = 0.3,
    min_words_for_classes: int = 50,
    max_word_distance: float = 0.24,
    min_words_for_words: int = 100,
) -> DataFrame:
    """Add base_failed, class_distance (to the language or to all texts, whichever is nearer), word_distance and kept."""
    df = referred.withColumns({"class_bins": _shares(F.array(*_classes())), "word_bins": _shares(_word_bins("n_common"))})
    df = df.withColumns({
        "base_failed": (F.col("n_words") < 10) | (F.lit(100).cast("long") * F.col("n_repeat_words") > F.lit(20).cast("long") * F.col("n_words")),
        "class_distance": F.least(distance("class_bins", "language_classes"), distance("class_bins", "all_classes")),
        "word_distance": distance("word_bins", "language_words"),
    })
    odd = ((F.col("n_words") >= min_words_for_classes) & (F.col("class_distance") > max_class_distance)) | (
        (F.col("n_words") >= min_words_for_words) & (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    )
    return df.withColumn("kept", ~F.col("base_failed") & ~odd)


def _judged(rows: DataFrame) -> DataFrame:
    """Counts, distances and verdict of each row of a table with ``text`` and ``lang``, without the text.

    Rows are written with their counts first: Spark would otherwise move the
    verdict below the steps that count, and repeat those steps for each use of
    a count.
    """
    common = written(common_words(rows), "quality-rules")
    counted = with_counts(rows.join(common.select("lang", "common"), "lang", "left")).drop("text")
    return with_verdict(with_references(written(counted, "quality-rules"), common))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of each row of ``docs`` (doc_id, text, lang; more columns ignored).

    Texts without words, null included, fail the base rules. Texts without a
    language are not judged by their words, and have no word_distance. Repeated
    rows stay.
    """
    return _judged(docs.select("doc_id", "text", "lang")).select(
        "doc_id", _numbered(F.col("n_words"), "n_words"), _numbered(F.col("word_chars"), "word_chars"),
        _numbered(F.col("c_symbols"), "n_symbols"), _numbered(F.col("n_dup_lines"), "n_dup_lines"),
        _numbered(F.col("n_repeat_words"), "n_repeat_words"), "base_failed", "kept", "class_distance", "word_distance",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return _judged(docs.select(F.struct("*").alias("row"), "text", "lang")).where("kept").select("row.*")
