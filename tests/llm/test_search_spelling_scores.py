"""Lexical search, spelling variants and language-model scores against direct computations.

All texts are invented for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playlake.llm import context_tree, lexical_search, spelling

#: The last columns are named like those that the operators make.
SCHEMA = "doc_id long, text string, n long, word string, score double, row long, item_id string, side int"


def _texts() -> list[str | None]:
    pick = random.Random(7)
    stems = ["river", "stone", "garden", "window", "élan", "Über", "naïve", "q7", "中文", "x_y", "THE", "of"]
    texts: list[str | None] = []
    for _ in range(120):
        chosen = []
        for _ in range(pick.randint(0, 40)):
            w = pick.choice(stems)
            at = pick.randrange(len(w))
            chosen.append(pick.choice([w, w, w, w[:at] + w[at + 1:], w[:at] + pick.choice("aeé") + w[at:]]))
        texts.append(pick.choice([" ", "\n", ", "]).join(chosen))
    return [*texts, *texts[:9], None, "", " \t", "!!", "long " * 30_000, *["y" * 40_000] * 3, *["z" * 30, "z" * 31] * 3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 50 else None, t, 1, "w", 0.5, 2, "x", 3) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


ITEMS = [("a", "The river of stone, 中文!"), ("b", "garden the of river"), ("b", "window q7"), ("c", None), ("d", "?"),
         ("e", "absent words"), (None, "the élan of it"), ("f", "river of the garden stone"), ("g", "the river of stone élan")]


def _ranking(docs: list[tuple], k: int) -> list[tuple]:
    terms = [(i, re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))) for i, t in docs]
    terms = [(i, Counter(found)) for i, found in terms if found]
    n_docs, total = len(terms), sum(sum(c.values()) for _, c in terms)
    held, queries, out = Counter(w for _, c in terms for w in c), defaultdict(set), []
    for item, text in ITEMS:
        queries[item].update(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text)))
    for item, query in queries.items():
        scores = []
        for i, c in terms:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in query if w in c)
            if score:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank, i if there else None, -s) for rank, (s, there, i) in enumerate(sorted(scores)[:k], start=1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_search_equals_direct_ranking(spark, docs, nothing, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAST_SHARED", 2)
    items = spark.createDataFrame([(i, t, "extra") for i, t in ITEMS], "item_id string, text string, rank string")
    got = lexical_search.search(docs, items, 20, block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, got.collect())) == Counter(_ranking(rows, 20))
    assert lexical_search.search(nothing, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_items_share_sums():
    items = [(i, f"one two three four own{i}") for i in range(6)]
    graph = lexical_search.QueryGraph(items)
    assert len(graph.members) == 2 * len(items)  # the shared sum and the item's own term
    by_term = lexical_search.np.arange(graph.nodes - sum(len(a) for a, _ in graph.sums))[:, None]
    terms = graph.vocabulary
    assert graph.evaluate(by_term)[:, 0].tolist() == [sum(terms[w.encode()] for w in t.split()) for _, t in items]


def _edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants_equal_all_pairs(docs, nothing):
    counts = Counter(w for t in _texts() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered: Counter = Counter()
    for w, n in counts.items():
        lowered[_lower(w)] += n
    n = {w: c for w, c in lowered.items() if len(w) >= 4 and c >= 2}
    near = {w: [v for v in n if _edit_apart(w, v)] for w in n}
    forms = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs and max(n[v] for v in vs) >= 2 * n[w]}

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    got = spelling.group_variants(docs, min_length=4, min_count=2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == {
        w: (forms.get(w), root(w), n[w], len(near[w]), n.get(forms.get(w))) for w in n}
    assert "z" * 30 in n and near["z" * 30] and not near["y" * 40_000]
    assert spelling.group_variants(nothing).count() == 0


def test_chains_of_forms_lead_to_one_root(spark):
    words = ["abcdefgh"[:i] + "xxxxxxxx"[i:] for i in range(9)]
    text = " ".join(w for i, w in enumerate(words) for _ in range(3 * 2**i))
    got = spelling.group_variants(spark.createDataFrame([(text,)], "text string")).collect()
    assert {r.word: r.root for r in got} == dict.fromkeys(words, words[-1])


def _tree_scores(training: list[bytes], stream: bytes, order: int) -> float:
    """Context-tree weighting straight from its definition, with a dictionary of all nodes."""
    zeros, ones = Counter(), Counter()

    def decisions(text: bytes, i: int):
        for k in range(8):
            yield (256 | text[i]) >> (8 - k), text[i] >> (7 - k) & 1

    for text in training:
        for i in range(order, len(text)):
            for node, bit in decisions(text, i):
                for depth in range(order + 1):
                    (ones if bit else zeros)[text[i - depth:i], node] += 1
    seen = zeros.keys() | ones.keys()

    def alone(key) -> float:
        a, b = zeros[key], ones[key]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weight = {}
    children = defaultdict(list)
    for context, node in seen:
        if context:
            children[context[1:], node].append((context, node))
    for key in sorted(seen, key=lambda key: -len(key[0])):
        own = alone(key)
        if len(key[0]) < order:
            own = math.log((math.exp(own) + math.exp(sum(weight[c] for c in children[key]))) / 2)
        weight[key] = own

    def chance(text: bytes, i: int, node: int, depth: int) -> float:
        key = text[i - depth:i], node
        mine = (ones[key] + 0.5) / (zeros[key] + ones[key] + 1)
        deeper = text[i - depth - 1:i], node
        if depth == order or deeper not in seen:
            return mine
        stop = math.exp(alone(key) - weight[key]) / 2
        return stop * mine + (1 - stop) * chance(text, i, node, depth + 1)

    return sum(math.log10(p if bit else 1 - p) for i in range(order, len(stream))
               for node, bit in decisions(stream, i) for p in [chance(stream, i, node, 0)])


def test_scores_follow_the_definition(spark):
    texts = ["the river the stone", "The stone  of\nthe river", "élan of stone", None, "the rivers of stones"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = context_tree.score(rows, F.col("doc_id") >= 3).orderBy("doc_id").collect()
    pad = b"\n" * context_tree.ORDER
    streams = [pad + " ".join(_lower(t).split()).encode() + b"\n" for t in texts]
    for r, stream in zip(got, streams, strict=True):
        want = _tree_scores(streams[:3], stream, context_tree.ORDER)
        assert r.score == pytest.approx(want, rel=1e-6)
        assert r.bits_per_byte == pytest.approx(-want * math.log2(10) / (len(stream) - context_tree.ORDER), rel=1e-6)


@pytest.mark.parametrize("held_values", [1 << 20, 100, 0])
def test_word_scores_equal_direct_sums(docs, nothing, held_values):
    out = F.col("doc_id") % 4 == 0
    got = context_tree.score(docs, out, held_values=held_values).collect()
    rows = [(r.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", _lower(r.text)), "\n"]) for r in docs.collect()]
    seen = Counter(w for i, found in rows if i is not None and i % 4 for w in found)
    total = sum(seen.values())
    z = total + 0.1 * (len(seen) + 1)
    want = Counter((i, i is None or i % 4 == 0, len(found), sum(w in seen for w in found), total,
                    round(sum(math.log10((seen[w] + 0.1) / z) for w in found), 4)) for i, found in rows)
    assert Counter((*tuple(r)[:5], round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert context_tree.score(nothing, out).count() == 0
    untrained = context_tree.score(docs, F.lit(True)).first()
    assert untrained.bits_per_byte == pytest.approx(8)


def test_chances_of_all_next_bytes_add_up_to_one(spark):
    ends = [(i, "ab" + chr(i)) for i in range(33, 127)]
    rows = spark.createDataFrame([(0, "abc abd abc"), *ends], "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_tree.score(rows, F.col("doc_id") > 0).collect()}
    assert sum(10 ** got[i] for i, _ in ends) < 1
    assert got[ord("c")] > got[ord("d")] > got[ord("~")]
