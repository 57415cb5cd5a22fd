"""Vector codes, benchmark leaks and source divergence against plain restatements of their rules.

All texts, items and vectors here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import pytest

from tickvol.llm import codes, divergence, leakage

# --- vector codes -----------------------------------------------------------

DRAW = random.Random(5)
VECTORS = [(i, [DRAW.choice([-0.5, 0.0, 0.125, 1.0]) + (i % 7) / 300 for _ in range(8)], i % 3 or None) for i in range(200)]
VECTORS += [(3, VECTORS[3][1], 1), (300, [0.1] * 7 + [None], 1), (301, None, 1), (302, [math.nan] + [0.0] * 7, 1)]
VECTORS += [(303, [math.inf] * 8, 2), (304, [], 2), (305, [0.5] * 4, 2), (None, [0.25] * 8, 2)]
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int, codes string, error int, vector int, part int"


def frame_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 0, 0, 0) for r in rows], VECTOR_SCHEMA).repartition(3)


def plain_codes(rows, parts, entries, rounds, scale):
    kept = [(i, v) for i, v, _ in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = 8 // parts
    cut = [(i, [tuple(math.floor(scale * x) for x in v[p * width : (p + 1) * width]) for p in range(parts)]) for i, v in kept]
    books = [[c[p] for _, c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, c in cut:
                members[nearest(p, c[p])[1]].append(c[p])
            moved.append([tuple(sum(x) // len(m) for x in zip(*m)) if m else e for m, e in zip(members, books[p])])
        books = moved
    found = [(i, [nearest(p, c[p]) for p in range(parts)]) for i, c in cut]
    return books, Counter((i, tuple(k for _, k in f), sum(d for d, _ in f)) for i, f in found)


@pytest.mark.parametrize("entries", [1, 6, 500])
def test_codes_equal_a_full_search(spark, entries):
    vectors = frame_of(spark, VECTORS)
    books = codes.fit(vectors, parts=4, entries=entries, rounds=2, scale=256)
    want_books, want = plain_codes(VECTORS, 4, entries, 2, 256)
    assert [[tuple(e) for e in book] for book in books.entries.tolist()] == want_books
    coded = codes.encode(vectors, books, keep=["vec_id", "label"])
    assert Counter((r["vec_id"], tuple(r["codes"]), r["error"]) for r in coded.collect()) == want


def test_codes_of_unusable_vectors(spark):
    for rows in ([], VECTORS[201:205]):
        vectors = frame_of(spark, rows)
        books = codes.fit(vectors, parts=4)
        assert books.entries.size == 0 and codes.encode(vectors, books, keep=["vec_id"]).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit(frame_of(spark, VECTORS), parts=3)


# --- benchmark leaks --------------------------------------------------------

SOME = "a b c d e ä1 f".split()


def some_words(seed, n, kinds=7):
    draw = random.Random(seed)
    return [draw.choice(SOME[:kinds]) for _ in range(n)]


ITEMS = [(i, " ".join(some_words(i, n, k))) for i, (n, k) in enumerate([(12, 7), (4, 7), (3, 3), (1, 7), (30, 3), (9, 2), (5, 7), (60, 7)])]
ITEMS[3] = (3, "Zebra!")
ITEMS += [(20, None), (21, ""), (22, " .. "), (0, ITEMS[0][1]), (None, "x y z"), (23, ITEMS[0][1] + " " + ITEMS[4][1]), (24, "B, a-C.  D")]
TEXTS = [(100 + i, " ".join(some_words(50 + i, 400, k))) for i, k in enumerate([7, 7, 3, 2])]
TEXTS += [(1, None), (2, ""), (3, "q " + ITEMS[7][1].upper().replace("Ä", "ä") + ". q"), (3, "q " + ITEMS[7][1].upper().replace("Ä", "ä") + ". q"), (None, "x Y... z zebra"), (4, "zebras only")]
TEXTS += [(5, "x " + "\n".join(ITEMS[0][1].split()) + " x " + ITEMS[4][1][:25] + " x"), (6, "w " * 30_000 + ITEMS[0][1])]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(window, len(own))
        for piece in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if words[at] == piece[0] and tuple(words[at : at + size]) == piece:
                    hit.update(range(at, at + size))
                    found.add("null" if item is None else str(item))
    return len(words), frozenset(hit), tuple(sorted(found))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 0, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, hits int, items string").repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize(("window", "block_words"), [(10, 250_000), (4, 250_000), (10, 40)])
def test_leaks_equal_a_plain_search(texts, items, window, block_words):
    found = leakage.find_leaks(texts, items, window, block_words=block_words).collect()
    covered = lambda hits: frozenset(i for h in hits for i in range(h["first"], h["last"] + 1))
    got = Counter((r["doc_id"], r["n_words"], covered(r["hits"]), tuple(r["items"])) for r in found)
    assert got == Counter((i, *plain_leaks(t, ITEMS, window)) for i, t in TEXTS)
    assert all(a["last"] + 1 < b["first"] for r in found for a, b in zip(r["hits"], r["hits"][1:]))


def test_leaks_are_taken_out(texts, items):
    kept = leakage.remove_leaks(texts, items, window=10, longest=12, coverage=0.9)
    assert kept.columns == texts.columns
    by_id = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert 3 not in by_id  # nearly all of it is a benchmark item
    assert by_id[1] is None and by_id[4] == "zebras only"
    assert by_id[6] == "w " * 30_000 and len(by_id[5]) < 10
    assert None not in by_id  # each of its words is hit
    assert leakage.remove_leaks(texts, items.where("false")).count() == len(TEXTS)
    assert leakage.find_leaks(texts.where("false"), items).count() == 0


# --- source divergence ------------------------------------------------------


def sourced_rows():
    draw = random.Random(11)
    rows = []
    for i in range(240):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "s3", None])
        kinds = ["Über", "the", "OF", "end's", "x1y", "été", "rare%d" % i, "for" if source == "s1" else "by", "同じ"]
        rows.append((lang, source, " ".join(draw.choices(kinds, k=draw.randint(0, 30))) or None))
    return [*rows, rows[0], rows[0], ("fr", "s1", "few words"), ("fr", "s2", None), ("it", "only", "one")]


def plain_audit(rows, least_docs, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    split = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = set()
    for lang in {r[0] for r in rows}:
        own = [(s, split(t)) for g, s, t in rows if g == lang]
        docs = Counter(w for _, words in own for w in set(words))
        kept = [w for w, n in docs.items() if n >= least_docs]

        def shares(words):
            counts = Counter(w for w in words if w in kept)
            total = sum(counts.values())
            return counts, {w: 1 + 1_000_000_000 * (counts[w] + 2) // (total + 2 * len(kept)) for w in kept}

        sources = {s: shares([w for o, words in own if o == s for w in words]) for s, _ in own}
        _, whole = shares([w for _, words in own for w in words])
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s, (counts, p) in sources.items():
            pairs = [(-sum(differ(p[w], q[w]) for w in kept), o.encode()) for o, (_, q) in sources.items() if o != s]
            terms = [(-differ(p[w], whole[w]), w.encode()) for w in kept if counts[w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, start=1)}
    return out


@pytest.mark.parametrize("cells", [1_000_000, 7])
def test_divergence_equals_a_plain_count(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50 if cells == 7 else 200_000)
    rows = sourced_rows()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "lang string, source string, text string, item string, count int").repartition(3)
    got = divergence.audit(docs, least_docs=10, top=3).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_audit(rows, 10, 3)
    assert divergence.audit(docs.where("false")).count() == 0
