"""Audit how the word use of text sources differs within each language.

Documents are cut into terms by a translate table: one pass lower-cases letters and blanks
separators, and splitting at blanks gives the terms. Each task adds up a counter per document
into counts by language, source and term, so only those sparse counts are shuffled.

A term's smoothed share of a source is a whole number of parts in a billion. Two shares p and
q differ by (p - q)^2 / (p + q), the terms of a triangular discrimination; summed over the
vocabulary of a language it says how far two sources are apart. All arithmetic is exact.

Null texts, languages and sources count as empty ones; a source without terms keeps its
group. Repeated documents count each time. An empty table has no groups and gives no rows.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, stored

#: Lower-cases A-Z and blanks every ASCII character that is not a letter.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
PARTS = 1_000_000_000
GROUP = ["lang", "source"]
#: Counts that a task holds before it passes them on.
HELD_TERMS = 200_000
#: Shares that are compared at once.
CELLS = 1_000_000


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """By language, source and term: occurrences (``count``) and documents that hold the term (``docs``)."""
    named = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for name, c in named.items()))

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        holding: dict[tuple, Counter] = defaultdict(Counter)

        def flush() -> dict:
            rows = [(*group, term.decode(), n, holding[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            counts.clear()
            holding.clear()
            return dict(zip(("lang", "source", "term", "count", "docs"), map(list, zip(*rows))))

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                own = Counter(text.encode().translate(TERM_BYTES).split())
                counts[lang, source].update(own)
                holding[lang, source].update(own.keys())
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield flush()
        if any(counts.values()):
            yield flush()

    partial = map_rows(texts, "lang string, source string, term string, count long, docs long", count)
    return partial.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


@dataclass
class Vocabulary:
    """What the shares in one language rest on: its number of kept terms and the occurrences of these."""

    terms: int
    total: int
    sources: dict[str, int]

    def share(self, count: int, total: int) -> int:
        """Smoothed share of a term in whole parts of a billion."""
        return 1 + PARTS * (count + 2) // (total + 2 * self.terms)


def _vocabularies(groups: DataFrame, terms: DataFrame) -> dict[str, Vocabulary]:
    """By language; the list of sources is short next to the result, which pairs them all."""
    used = terms.select("lang", F.explode("sources").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.count").alias("total"))
    known = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("total")).collect()
    found = {r["lang"]: Vocabulary(r["terms"], r["total"], {}) for r in known}
    for r in groups.join(used, GROUP, "left").orderBy(*GROUP).collect():
        found.setdefault(r["lang"], Vocabulary(0, 0, {})).sources[r["source"]] = r["total"] or 0
    return found


def _pair_sums(shares: np.ndarray) -> np.ndarray:
    """Summed differences between all columns of a term x source table of shares."""
    sums = np.zeros((shares.shape[1],) * 2, np.int64)
    for i in range(shares.shape[1] - 1):
        own, others = shares[:, i : i + 1], shares[:, i + 1 :]
        sums[i, i + 1 :] = ((own - others) ** 2 // (own + others)).sum(axis=0)
    return sums + sums.T


def _differences(terms: DataFrame, vocabularies: dict[str, Vocabulary], top: int) -> DataFrame:
    """Each task's sums for pairs of sources, and its most overused terms of each source."""

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        sums: dict[str, np.ndarray] = {}
        overused: dict[tuple[str, str], list[tuple[int, str]]] = defaultdict(list)
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, *term in zip(batch["lang"], batch["term"], batch["count"], batch["sources"]):
                by_lang[lang].append(term)
            for lang, rows in by_lang.items():
                known = vocabularies[lang]
                place = {source: i for i, source in enumerate(known.sources)}
                absent = np.array([known.share(0, total) for total in known.sources.values()], np.int64)
                step = max(1, CELLS // len(place))
                for begin in range(0, len(rows), step):
                    part = rows[begin : begin + step]
                    shares = np.tile(absent, (len(part), 1))
                    for i, (term, count, sources) in enumerate(part):
                        q = known.share(count, known.total)
                        for own in sources:
                            p = known.share(own["count"], known.sources[own["source"]])
                            shares[i, place[own["source"]]] = p
                            if p > q:
                                overused[lang, own["source"]].append((-((p - q) ** 2 // (p + q)), term))
                    sums[lang] = sums.get(lang, 0) + _pair_sums(shares)
            for group, found in overused.items():
                overused[group] = heapq.nsmallest(top, found)
        rows = [(*group, "term", term, -value) for group, found in overused.items() for value, term in found]
        for lang, table in sums.items():
            names = list(vocabularies[lang].sources)
            rows += [(lang, names[i], "pair", names[j], int(table[i, j])) for i in range(len(names)) for j in range(len(names)) if i != j]
        if rows:
            yield dict(zip(("lang", "source", "part", "item", "value"), map(list, zip(*rows))))

    return map_rows(terms, "lang string, source string, part string, item string, value long", compare)


def audit(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """How far the sources of each language are apart, and by which terms.

    A language's vocabulary are the terms in at least ``least_docs`` of its documents. Part
    ``pair`` compares every source with every other source of its language; part ``term`` lists
    the ``top`` terms that a source uses more than its language does. Rows are ranked by
    ``value`` within language, source and part, equal values by item.
    """
    counts = term_counts(docs, lang_col, source_col, text_col)
    terms = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources")
    )
    terms = stored(terms.where(F.col("docs") >= least_docs), "terms")
    groups = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for n, c in (("lang", lang_col), ("source", source_col)))).distinct()
    groups = stored(groups, "groups")
    found = _differences(terms, _vocabularies(groups, terms), top)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    whole = found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return whole.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
