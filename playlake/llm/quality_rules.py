"""Quality rules: fixed limits on text statistics, then a learned decision list.

All statistics are built-in expressions over the whole text. Words are runs of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import decision_list
from playlake.llm.decision_list import Rule
from playlake.llm.tables import let, stored

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:/=@()"

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the learned rules test; ratios, so that they hold for texts of any length.
FEATURES = ("n_words", "chars_per_word", "symbols_per_word", "marks_per_word",
            "repeat_share", "dup_line_share", "distinct_share")


def _count(text: Column, characters: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places later."""
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))


def _repeated_words(hashes: Column) -> Column:
    """Words inside a window of eight that occurs at least twice.

    Windows are compared by a 64-bit hash of their words' hashes.
    """
    def covered(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(p: Column) -> Column:
            twice = F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def length(starts: Column) -> Column:
            steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(
                F.get(starts, k + 1) - s, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(pairs, positions), length)

    def of(h: Column) -> Column:
        # Hashes of 2, 4 and 8 words in turn; the last seven start too late for a whole window.
        windows = _joined(_joined(_joined(h, 1), 2), 4)
        whole = F.slice(windows, F.lit(1), F.size(h) - WINDOW + 1)
        return F.when(F.size(h) > WINDOW, let(whole, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)

    return of(hashes)


def statistics(text: Column) -> Column:
    """All statistics of a text as one struct; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    hashes = let(words, lambda w: F.struct(
        F.char_length(F.array_join(w, "")).alias("chars"), F.transform(w, lambda x: F.xxhash64(x)).alias("h")))
    from_words = let(hashes, lambda x: F.struct(
        x["chars"].alias("chars"), F.size(x["h"]).alias("n"), let(x["h"], _repeated_words).alias("repeated"),
        F.size(F.array_distinct(x["h"])).alias("distinct")))
    from_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    return let(F.struct(from_words.alias("w"), from_lines.alias("l")), lambda s: F.struct(
        s["w"]["n"].cast("long").alias("n_words"),
        s["w"]["chars"].cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        s["l"]["again"].cast("long").alias("n_dup_lines"),
        s["w"]["repeated"].cast("long").alias("n_repeat_words"),
        s["l"]["n"].cast("long").alias("n_lines"),
        s["w"]["distinct"].cast("long").alias("n_distinct_words"),
        _count(text, MARKS).cast("long").alias("n_marks"),
    ))


def features(s: Column) -> dict[str, Column]:
    """The tested ratios, from a ``statistics`` struct; 0 where the divisor is 0."""
    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(s[a], s[b]), F.lit(0.0))

    return {
        "n_words": s["n_words"].cast("double"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "marks_per_word": ratio("n_marks", "n_words"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_share": ratio("n_distinct_words", "n_words"),
    }


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the statistics struct ``s`` of every document, stored."""
    return stored(docs.select(F.col(key).alias("doc_id"), statistics(F.col(text)).alias("s")), "text-statistics")


def learn_rules(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for low quality, learned from every labelled document that passes the fixed limits.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows with a NULL
    in either are left out, and without usable labels there are no rules.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    known = stats.where(~base_failed(F.col("s"))).join(marked, "doc_id").select(
        (F.col("quality") == 0).alias("bad"), *[c.alias(n) for n, c in features(F.col("s")).items()])
    return decision_list.learn(stored(known, "labelled-documents"), "bad", list(FEATURES))


def judge(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: its statistics, whether a fixed limit or which rule rejects it, and ``kept``.

    A NULL or empty text has no words and fails the limit on words. Repeated
    rows are judged alike, one row each.
    """
    s = F.col("s")
    return stats.select(
        "doc_id", *[s[c].alias(c) for c in STATISTICS], base_failed(s).alias("base_failed"),
        decision_list.first_match(rules, features(s)).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass the fixed limits and the learned rules, all columns unchanged.

    The statistics are computed again in the filter, so that no text is shuffled.
    """
    rules = learn_rules(measured(docs, key, text), labels)
    verdict = let(statistics(F.col(text)),
                  lambda s: ~base_failed(s) & decision_list.first_match(rules, features(s)).isNull())
    return docs.where(verdict)
