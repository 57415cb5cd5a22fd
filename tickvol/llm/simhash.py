"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds one bit per majority over the hashes of a text's word shingles.
Two fingerprints link when few enough bits differ. To find links without comparing
all pairs, each fingerprint is cut into segments: within the allowed distance, two
fingerprints agree on some segment up to a small radius, so the Hamming balls of half
that radius around both segments meet. Every fingerprint enters a table under each
value of its segments' balls; those that share a value are verified on all bits.

Only distinct fingerprints take part, so copies cost nothing. Within one table entry
only links that join it up are reported, not all pairs. Linked groups are then
labelled with the smallest id in them.

Null, empty and blank texts have fingerprint zero and link like any others. Rows that
share an id are one document as far as ids go: each row still gets its own answer. An
empty table gives an empty table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, select_texts, stored

HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 2, 32
#: Members of one table entry compared in one task; longer entries are linked through midpoints.
LONGEST_ENTRY = 20_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the ASCII-lower-cased text's word shingles, as a signed 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    first = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, ends[width - 1 :].tolist())], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """The fingerprint of every document."""

    def run(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]}

    return map_rows(texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint long", run)


def ball(value: Column, bits: int, radius: int) -> Column:
    """All values within ``radius`` bits of ``value``."""
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), lambda m: value.bitwiseXOR(m.cast("long")))


def joining_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``members``: one per newly reached member."""
    links, rest = [], members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def table_links(table: DataFrame, distance: int, longest: int) -> DataFrame:
    """Verified links (a, b) within the entries of a table sorted by entry; b is null for members of long entries."""

    def run(batches):
        held_key, held, long_entry = None, [], False
        a, b = [], []

        def close():
            if not long_entry and len(held) > 1:
                for x, y in joining_links(np.array(held, np.int64), distance):
                    a.append(x)
                    b.append(y)

        for batch in batches:
            keys, values = np.array(batch["entry"], np.int64), np.array(batch["fingerprint"], np.int64)
            begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[begins[1:], len(keys)]
            single = (ends - begins == 1)
            single[[0, -1]] = False
            for begin, end in zip(begins[~single].tolist(), ends[~single].tolist()):
                if keys[begin] != held_key:
                    close()
                    held_key, held, long_entry = keys[begin], [], False
                held += values[begin:end].tolist()
                if long_entry or len(held) > longest:
                    a += held
                    b += [None] * len(held)
                    held, long_entry = [], True
            if a:
                yield {"a": a, "b": b}
                a, b = [], []
        close()
        yield {"a": a, "b": b}

    return map_rows(table, "a long, b long", run)


def find_links(distinct: DataFrame, distance: int, longest: int = LONGEST_ENTRY) -> DataFrame:
    """Links between distinct fingerprints that connect all within ``distance`` bits of each other."""
    radius = -(-(distance // SEGMENTS) // 2)
    low_bits = (1 << SEGMENT_BITS) - 1
    segments = [F.shiftrightunsigned("fingerprint", i * SEGMENT_BITS).bitwiseAND(F.lit(low_bits)) for i in range(SEGMENTS)]
    balls = [ball(s.bitwiseOR(F.lit(i << SEGMENT_BITS)), SEGMENT_BITS, radius) for i, s in enumerate(segments)]
    table = distinct.select(F.explode(F.concat(*balls)).alias("entry"), "fingerprint")
    found = stored(table_links(table.repartition("entry").sortWithinPartitions("entry"), distance, longest).distinct(), "links")
    links = found.where("b IS NOT NULL")
    crowded = found.where("b IS NULL").select(F.col("a").alias("fingerprint"))
    if crowded.isEmpty():
        return links
    # Two fingerprints are within the distance exactly if some midpoint is within half of it of both,
    # where an odd distance is halved into one bit less for one of them and one more for the other.
    near, far = (
        crowded.select(F.explode(ball(F.col("fingerprint"), 64, radius)).alias("midpoint"), "fingerprint")
        for radius in (distance // 2, -(-distance // 2))
    )
    lowest = near.groupBy("midpoint").agg(F.min("fingerprint").alias("a"))
    return links.unionByName(far.join(lowest, "midpoint").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of each linked ``node``'s component, by alternating large and small stars.

    Each round links nodes to the smallest neighbour's neighbours; rounds grow with the
    logarithm of a component's diameter. Nodes that are their own root are left out.
    """
    stars, before = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(small.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "stars")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text",
    longest: int = LONGEST_ENTRY,
) -> DataFrame:
    """Fingerprint of every document and, as ``component_id``, the smallest id it is linked to, directly or not."""
    if distance // SEGMENTS > 2:
        raise ValueError(f"at most {3 * SEGMENTS - 1} differing bits")
    marked = stored(fingerprints(select_texts(docs, id_col, text_col), shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(find_links(distinct.select("fingerprint"), distance, longest)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: one row of each linked group stays, whole and unchanged."""
    row = F.md5(F.to_json(F.struct(*(docs[c] for c in docs.columns))))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"), docs[text_col].alias("body"))
    first = near_duplicates(keyed, shingle, distance, "row", "body").select("component_id").distinct()
    kept = keyed.join(first, keyed["row"] == first["component_id"], "left_semi").dropDuplicates(["row"])
    return kept.select("doc.*")
