"""Secret scans: fixed patterns, and random-looking strings found by character models.

Positions are code points, ends exclusive. The fixed patterns find assignments
such as ``token = "..."``, cloud access ids and long hexadecimal strings.
Beyond these, every long run of identifier characters is scored by two
first-order character models, one of random strings and one of ordinary
identifiers; a high log-likelihood ratio marks the run as a secret.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.labelled_strings import ordinary_strings, random_strings
from playlake.llm.tables import let, stored

ASSIGN = (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern and the least length of its value, in the order in which equal starts are listed.
#: A shorter run of the last two kinds can't hide a longer one, so their length is in the pattern.
KINDS = (("assign", ASSIGN, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0), ("hex", r"[0-9a-f]{24,}", 0))

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-="
#: An equals sign belongs to a run only as padding at its end; after a name it is followed by a value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
SPAN = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"
MASK = "[secret]"
#: Weight of a character's general frequency beside its frequency after another one. It is high, so that an
#: unknown secret among the ordinary samples doesn't make itself look ordinary.
LEAN = 200


def _spans(text: Column, kind: str, number: int, pattern: str, least: int) -> Column:
    """Matches of ``pattern``, leftmost first, without those whose value is shorter than ``least``.

    The matches and the text between them alternate, so their lengths give the positions.
    """
    def located(parts: Column) -> Column:
        def add(state: Column, k: Column) -> Column:
            start = state["at"] + F.char_length(F.get(parts["gaps"], k))
            match = F.get(parts["matches"], k)
            end = start + F.char_length(match)
            span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), end.alias("end"),
                            F.lit(kind).alias("kind"), match.alias("value"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts["matches"]) - 1), first, add, lambda s: s["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    found = F.when(text.rlike(pattern), let(parts, located)).otherwise(F.array().cast(SPAN))
    if least:
        found = F.filter(found, lambda s: F.char_length(F.regexp_extract(s["value"], pattern, 2)) >= least)
    return found


def base_spans(text: Column) -> Column:
    """What the fixed patterns find, by start and then kind."""
    return F.array_sort(F.concat(*[_spans(text, k, i, p, n) for i, (k, p, n) in enumerate(KINDS)]))


def findings(text: Column) -> Column:
    """Struct of ``base`` spans and ``other`` long runs of identifier characters that reach beyond every base span."""
    text = F.coalesce(text, F.lit(""))
    both = F.struct(base_spans(text).alias("base"), _spans(text, "random", len(KINDS), CANDIDATE, 0).alias("long"))
    return let(both, lambda b: F.struct(b["base"].alias("base"), F.filter(b["long"], lambda c: ~F.exists(
        b["base"], lambda s: (s["start"] <= c["start"]) & (c["end"] <= s["end"]))).alias("other")))


def _apart(s: Column) -> Column:
    """The long runs that touch no base span."""
    return F.filter(s["other"], lambda c: ~F.exists(s["base"], lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio for each pair of characters, and the total a secret must reach."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, value: Column) -> Column:
        size = len(ALPHABET)
        table = F.split(F.lit(",".join(f"{r:.5f}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        return let(codes, lambda c: F.aggregate(
            F.sequence(F.lit(0), F.size(c) - 2), F.lit(0.0),
            lambda total, i: total + F.coalesce(F.get(table, F.get(c, i) * size + F.get(c, i + 1)), F.lit(0.0))))


def _refined(labelled: list[str], corpus: dict[str, int]) -> dict[str, float]:
    """Pair counts of the labelled strings and the corpus, which weighs at most as much as they do."""
    counts = Counter(a + b for value in labelled for a, b in zip(value, value[1:], strict=False))
    weight = min(1.0, counts.total() / max(1, sum(corpus.values())))
    return {pair: counts[pair] + weight * corpus.get(pair, 0) for pair in counts.keys() | corpus.keys()}


def train(found: DataFrame, *, threshold: float = math.log(1e4)) -> CharacterModels:
    """Fit both models on labelled strings and every finding of the corpus, ``found`` holding the struct ``s`` of each document.

    The corpus adds the distinct values of the fixed patterns (random) and the
    other distinct long runs (ordinary), unless a known secret is part of them. It only refines the models: its known
    secrets may be few or all written in one alphabet, and unknown ones are among
    its other runs. Pairs of characters are counted by Spark; the driver gets one
    row per pair and label, some thousands at most.
    """
    value = F.regexp_extract("x.value", r"([A-Za-z0-9+/_-]+=*)$", 1)
    samples = found.select(F.lit(True).alias("random"), F.explode("s.base").alias("x")).unionByName(
        found.select(F.lit(False).alias("random"), F.explode(_apart(F.col("s"))).alias("x"))
    ).select("random", value.alias("value")).where("length(value) > 1").distinct()
    letters, last = F.split("value", ""), F.char_length("value") - 1
    pairs = F.zip_with(F.slice(letters, 1, last), F.slice(letters, 2, last), lambda a, b: F.concat(a, b))
    counts = samples.select("random", F.explode(pairs).alias("pair")).groupBy(
        "random", "pair").count().collect()
    n = {label: _refined(labelled, {r["pair"]: r["count"] for r in counts if r["random"] == label})
         for label, labelled in ((True, random_strings()), (False, ordinary_strings()))}

    def log_probabilities(label: bool) -> list[float]:
        """Of each character after each other one; rare beginnings lean on how common the next character is."""
        before: dict[str, float] = defaultdict(float)
        after: dict[str, float] = defaultdict(float)
        for pair, count in n[label].items():
            before[pair[0]] += count
            after[pair[1]] += count
        total = sum(after.values())
        common = {b: (after[b] + 0.5) / (total + 0.5 * len(ALPHABET)) for b in ALPHABET}
        return [math.log((n[label].get(a + b, 0) + LEAN * common[b]) / (before[a] + LEAN)) for a in ALPHABET for b in ALPHABET]

    ratios = tuple(r - o for r, o in zip(log_probabilities(True), log_probabilities(False), strict=True))
    return CharacterModels(ratios, threshold)


def all_spans(s: Column, models: CharacterModels) -> Column:
    """The base spans and the long runs that the models call random, by start and then kind."""
    return F.array_sort(F.concat(s["base"], F.filter(s["other"], lambda x: models.score(x["value"]) >= models.threshold)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts per kind, a digest of the base spans and the list of all spans.

    A NULL text counts as empty and has no spans. Repeated rows get one row each.
    """
    found = stored(docs.select(F.col(key).alias("doc_id"), findings(F.col(text)).alias("s")), "secret-findings")
    spans = all_spans(F.col("s"), train(found))
    table = found.select("doc_id", F.col("s.base").alias("base"), spans.alias("all"))

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return table.select("doc_id", *[count(k) for k, _, _ in KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("all")).alias("spans"), count("random"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark; spans that overlap are replaced together."""
    def add(state: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= state["at"], F.concat(
            F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["parts"], F.array(gap)).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, first, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))))


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """All documents, each secret in their text masked; ``length``, if there, follows the new text.

    A text without secrets stays as it is, and so does NULL. The findings are
    made again in the last step, so that no text is shuffled.
    """
    models = train(stored(docs.select(findings(F.col(text)).alias("s")), "secret-findings"))
    new = let(all_spans_of(F.col(text), models), lambda spans: masked(F.col(text), spans))
    out = docs.withColumn(text, new)
    if length in docs.columns:
        changed = F.char_length(F.col(text)).cast(docs.schema[length].dataType)
        out = out.withColumn(length, F.when(F.col(text).isNotNull(), changed).otherwise(F.col(length)))
    return out


def all_spans_of(text: Column, models: CharacterModels) -> Column:
    return let(findings(text), lambda s: all_spans(s, models))
