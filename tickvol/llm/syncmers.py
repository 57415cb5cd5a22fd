"""Document fingerprints from closed syncmers.

A k-mer of a text's bytes is a closed syncmer if its smallest inner s-mer, by hash,
lies at either edge. Whether it is one depends on its own bytes alone, so a passage
keeps its anchors wherever it stands. A fingerprint holds all anchors with their places,
so it grows with the text. Two fingerprints are alike as far as they share anchors in
the same order; of anchors that repeat, the first matches the first, and so on.

Texts without a syncmer, such as all that are shorter than a k-mer, have one anchor for
the whole text, empty and null texts none; two texts without anchors are alike. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, portions, select_texts

#: Bytes of the inner s-mers, and s-mers in a k-mer (40 bytes, about one anchor in 16).
S, WINDOW = 8, 33

Anchors = list[tuple[int, int]]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(data: bytes) -> Anchors:
    """All closed syncmers, as (place, hash) in order of place."""
    whole_text = [(0, xxhash.xxh32_intdigest(data))] if data else []
    if len(data) < S + WINDOW - 1:
        return whole_text
    inner = _mix(np.ndarray(len(data) - S + 1, "<u8", data, strides=(1,)))
    lowest = inner
    for width in (1, 2, 4, 8, 16):
        lowest = np.minimum(lowest[:-width], lowest[width:])
    lowest = np.minimum(lowest[:-1], lowest[1:])
    last = len(inner) - WINDOW + 1
    places = np.flatnonzero(np.minimum(inner[:last], inner[WINDOW - 1 :]) == lowest)
    if not len(places):
        return whole_text
    whole = np.zeros(len(places), np.uint64)
    for at in range(0, WINDOW, S):
        whole = _mix(whole + inner[places + at])
    return list(zip(places.tolist(), (whole >> np.uint64(32)).tolist()))


def as_text(found: Anchors) -> str:
    """A fingerprint as hexadecimal ``hash@place``, comma-joined."""
    return ",".join(f"{h:08x}@{place:x}" for place, h in found)


def numbered(found: Anchors) -> Iterator[tuple[int, int]]:
    """Each anchor's hash, and how often it came before."""
    seen: dict[int, int] = {}
    for _, h in found:
        n = seen[h] = seen.get(h, -1) + 1
        yield h, n


def likeness(a: Anchors, b: Anchors) -> float:
    """Share of the anchors that two fingerprints have in common, in the same order (0 to 1)."""
    if not a or not b:
        return float(not a and not b)
    at = {anchor: i for i, anchor in enumerate(numbered(b))}
    chain: list[int] = []
    for anchor in numbered(a):
        if anchor in at:
            i = bisect_left(chain, at[anchor])
            chain[i : i + 1] = [at[anchor]]
    return 2 * len(chain) / (len(a) + len(b))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint of every document, as text."""
    texts = select_texts(docs, id_col, text_col)

    def run(batches):
        for batch in batches:
            for a, b in portions(batch["text"]):
                yield {"doc_id": batch["doc_id"][a:b], "fingerprint": [as_text(anchors(t.encode())) for t in batch["text"][a:b]]}

    return map_rows(texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint string", run)


def with_next(
    docs: DataFrame, schema: str, function: Callable[[Iterator[tuple[object, str, str]]], Iterator[dict]],
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Run ``function`` over (id, text, text of the next lower id); the lowest id is followed by the highest.

    Documents are dealt out by ranges of ids. The highest document of each range also
    visits the range above it, where it follows the lowest one, so texts are shuffled
    once and no task needs more than its own range. Ids are numbers of any size: ranges are
    cut by their value as doubles, and rows within a range are ordered by the id itself. Null
    ids come last; equal ids are ordered by their texts.
    """
    spark, texts = docs.sparkSession, select_texts(docs, id_col, text_col)
    texts = texts.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    parts = max(2, texts.rdd.getNumPartitions())
    edges = sorted(set(texts.select("place").where("doc_id IS NOT NULL").approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)))
    area = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= F.col("place")))
    texts = texts.withColumn("area", area)
    highest = sorted((r["area"], r["place"]) for r in texts.groupBy("area").agg(F.max("place").alias("place")).collect())
    visits = [(area, place, highest[(i + 1) % len(highest)][0]) for i, (area, place) in enumerate(highest)]
    visitors = texts.join(F.broadcast(spark.createDataFrame(visits, "area int, place double, above int")), ["area", "place"])
    dealt = texts.withColumn("visits", F.lit(False)).unionByName(
        visitors.withColumn("area", F.col("above")).drop("above").withColumn("visits", F.lit(True))
    )
    ordered = dealt.repartitionByRange(parts, "area").sortWithinPartitions("area", "visits", F.desc("doc_id"), "text")

    def pairs(batches):
        held = None
        for batch in batches:
            for row in zip(batch["doc_id"], batch["text"], batch["area"], batch["visits"]):
                if held and not held[3]:
                    yield held[0], held[1], row[1]
                held = row

    return map_rows(ordered.select("doc_id", "text", "area", "visits"), schema, lambda batches: function(pairs(batches)))
