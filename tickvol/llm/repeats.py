"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere,
in another document or the same one. Texts are parsed at rolling-hash triggers: each
window of ``length`` bytes belongs to the lowest hash in it, so equal windows share
their trigger and the bytes around it wherever they stand. The parse is a small table
of phrases: ranges of windows with one trigger, a hash of bytes that all of them hold,
and a hash of their whole content. Phrases whose first hash is met once in the corpus
are done with. Those whose whole content is met again go without a look at their text.
Only where contents of one hash differ, as at the ends of a passage, one phrase of each
content is cut from its text, and their windows are ordered and compared.

Copies of a whole text take part once. Null and empty texts, and texts shorter than
``length``, have nothing to remove. Matches never cross documents. An empty table gives
an empty table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.rows import join_some, map_rows, portions, select_texts, small_side, stored, text_key

#: Bytes hashed for a trigger.
TRIGGER = 16
#: Bits that hold a place in a text; Spark's texts are shorter than this.
PLACE_BITS = 31
#: Phrases with one hash that are compared in one task; more are compared by single windows.
LARGEST_GROUP = 10_000
#: Bytes of phrases compared at once; the comparison takes over 35 times as much memory.
HELD_BYTES = 500_000
#: Characters of texts parsed at once; their phrases take several times as much memory.
PARSED_CHARS = 1_000_000
#: Bytes of a batch with lists of ranges that are made Python objects at once; these take up to 30 times as much memory.
LISTED_BYTES = 1_000_000
SPANS = "array<struct<start:int,end:int>>"

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def phrases(data: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(hash, hash of the content, first window, last window) of all ranges of windows with one trigger.

    A range is cut where half of the other bytes lie before the trigger, so that all
    its windows share the trigger and half a window more on one side.
    """
    if len(data) < length:
        return []
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = words[:-8] * np.uint64(BASE) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(29)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE)
    span, mask = length - TRIGGER + 1, (1 << PLACE_BITS) - 1
    lowest = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(mask, mask - len(hashes), -1, dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    triggers = mask - (lowest & np.uint64(mask)).astype(np.int64)
    firsts = np.flatnonzero(np.r_[True, triggers[1:] != triggers[:-1]])
    lasts = np.r_[firsts[1:], len(triggers)] - 1
    half, out, digest = span // 2, [], xxhash.xxh3_64_intdigest

    def add(common: int, first: int, last: int) -> None:
        out.append((common - 2**63, digest(data[first : last + length]) - 2**63, first, last))

    for first, last, at in zip(firsts.tolist(), lasts.tolist(), triggers[firsts].tolist()):
        if first <= at - half:
            add(digest(data[at - half : at + TRIGGER]), first, min(last, at - half))
        if last > at - half:
            add(digest(data[at : at + TRIGGER + half], 1), max(first, at - half + 1), last)
    return out


def window_hashes(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of all pieces, and the number of windows of each piece."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * _powers(BASE, int(sizes.max()))[place])])
    counts = sizes - length + 1
    windows = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    inverse = _powers(pow(BASE, -1, 2**64), int(sizes.max()))
    return (sums[windows + length] - sums[windows]) * inverse[place[windows]], counts


def parse_batches(batches: Iterator[dict], length: int) -> Iterator[dict]:
    """Keys, sizes and phrases of texts, a portion of each batch at a time."""
    for batch in batches:
        for begin, end in portions(batch["text"], PARSED_CHARS):
            data = [t.encode() for t in batch["text"][begin:end]]
            yield {
                "key": batch["key"][begin:end], "n_bytes": [len(d) for d in data],
                "phrases": [[dict(zip(("hash", "content", "first", "last"), p)) for p in phrases(d, length)] for d in data],
            }


def parse(texts: DataFrame, length: int) -> DataFrame:
    """Each text's key, size and phrases."""
    schema = "key binary, n_bytes long, phrases array<struct<hash:long,content:long,first:int,last:int>>"
    return map_rows(texts.select("key", "text"), schema, lambda batches: parse_batches(batches, length))


def cut_pieces(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of all windows of the wanted phrases, from one copy of each text."""

    def run(batches):
        for batch in batches:
            for begin, end in portions(batch["text"], PARSED_CHARS):
                out = defaultdict(list)
                for key, text, own in zip(*(batch[c][begin:end] for c in ("key", "text", "phrases"))):
                    data = text.encode()
                    for p in own:
                        for name, value in (("hash", p["hash"]), ("crowded", p["crowded"]), ("key", key), ("first", p["first"]), ("piece", data[p["first"] : p["last"] + length])):
                            out[name].append(value)
                if out:
                    yield out

    joined = join_some(texts, wanted, "key").dropDuplicates(["key"]).select("key", "text", "phrases")
    return map_rows(joined, "hash long, crowded boolean, key binary, first int, piece binary", run, LISTED_BYTES)


def repeated_in_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Spans (key, start, end) of windows that occur twice among phrases of one hash."""

    def compare(held):
        out = {"key": [], "start": [], "end": []}
        if held:
            hashes, counts = window_hashes([h[2] for h in held], length)
            order = np.argsort(hashes, kind="stable")
            same = hashes[order[1:]] == hashes[order[:-1]]
            again = np.zeros(len(hashes) + 1, bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            owner = np.append(np.repeat(np.arange(len(held)), counts), -1)
            runs = np.flatnonzero(np.r_[True, (again[1:] != again[:-1]) | (owner[1:] != owner[:-1])])
            begins = np.cumsum(counts) - counts
            for a, b in zip(runs[:-1].tolist(), runs[1:].tolist()):
                if again[a]:
                    key, first, _ = held[owner[a]]
                    shift = first - int(begins[owner[a]])
                    for name, value in (("key", key), ("start", a + shift), ("end", b - 1 + shift + length)):
                        out[name].append(value)
        return out

    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for group, key, first, piece in zip(batch["hash"], batch["key"], batch["first"], batch["piece"]):
                if group != last and size > HELD_BYTES:
                    yield compare(held)
                    held, size = [], 0
                held.append((key, first, piece))
                size, last = size + len(piece), group
        yield compare(held)

    together = pieces.where("NOT crowded").select("hash", "key", "first", "piece").repartition("hash").sortWithinPartitions("hash")
    return map_rows(together, "key binary, start int, end int", run)


def repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """The same for phrases too frequent for one task: windows are counted by their own hash."""

    def run(batches):
        for batch in batches:
            for key, first, piece in zip(batch["key"], batch["first"], batch["piece"]):
                hashes, counts = window_hashes([piece], length)
                n = int(counts[0])
                yield {"window": hashes.view(np.int64), "key": [key] * n, "start": list(range(first, first + n))}

    windows = map_rows(pieces.where("crowded").select("key", "first", "piece"), "window long, key binary, start int", run)
    again = stored(windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated-windows")
    return windows.join(small_side(again), "window").select("key", "start", (F.col("start") + length).alias("end"))


def repeated_phrases(parsed: DataFrame, length: int, largest_group: int) -> DataFrame:
    """For each text with frequent phrases: those to be compared, and the ranges (``spans``) of those whose whole content is met again."""
    each = parsed.select("key", F.explode("phrases").alias("phrase")).select("key", "phrase.*")
    # Copies of a text have the same places, so phrases met only in them count once.
    place = F.xxhash64("key", "first")
    counted = each.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("lowest"), F.max(place).alias("highest"))
    frequent = stored(counted.where("lowest < highest").select("hash", (F.col("n") > largest_group).alias("crowded")), "frequent-hashes")
    crowded = stored(frequent.where("crowded"), "crowded-hashes")
    some_crowded = not crowded.isEmpty()
    if some_crowded:
        crowded = small_side(crowded)
        rest = join_some(each.join(crowded, "hash", "left_anti"), frequent.where("NOT crowded"), "hash")
    else:
        rest = join_some(each, frequent, "hash")
    one_hash, one_content = Window.partitionBy("hash"), Window.partitionBy("hash", "content")
    found = (
        rest.withColumn("place", place)
        .withColumns({"lowest": F.min("place").over(one_content), "highest": F.max("place").over(one_content)})
        .withColumns({"differ": F.min("content").over(one_hash) < F.max("content").over(one_hash)})
        .select("key", "hash", "first", "last", "crowded", F.expr("lowest < highest").alias("again"), F.expr("differ AND place = lowest").alias("compared"))
        .where("again OR compared")
    )
    if some_crowded:  # Crowded hashes are few and never meet in one task.
        found = found.unionByName(each.join(crowded, "hash").select("key", "hash", "first", "last", "crowded", F.lit(False).alias("again"), F.lit(True).alias("compared")))
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return found.groupBy("key").agg(
        F.collect_set(F.when(F.col("compared"), F.struct("hash", "first", "last", "crowded"))).alias("phrases"),
        F.collect_set(F.when(F.col("again"), span)).alias("spans"),
    )


def repeated_spans(docs: DataFrame, length: int = 400, text_col: str = "text", largest_group: int = LARGEST_GROUP) -> DataFrame:
    """For each distinct text with repeated passages: its key and the byte ranges (start, end) they cover, in order and apart."""
    texts = select_texts(docs, text_col, text_col).select("text", text_key(F.col("text")).alias("key")).where(F.octet_length("text") >= length)
    parsed = stored(parse(texts, length), "phrases")
    copied = parsed.groupBy("key").agg(F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes")).where("copies > 1").select("key", F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end"))
    repeated = stored(repeated_phrases(parsed, length, largest_group), "repeated-phrases")
    pieces = stored(cut_pieces(texts, repeated.where("size(phrases) > 0").select("key", "phrases"), length), "pieces")
    spans = repeated_in_groups(pieces, length).unionByName(copied)
    if not pieces.where("crowded").isEmpty():
        spans = spans.unionByName(repeated_windows(pieces, length))
    lists = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).unionByName(repeated.where("size(spans) > 0").select("key", "spans"))
    together = lists.groupBy("key").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))

    def run(batches):
        for batch in batches:
            yield {"key": batch["key"], "spans": [[{"start": a, "end": b} for a, b in merged(own)] for own in batch["spans"]]}

    return stored(map_rows(together, f"key binary, spans {SPANS}", run, LISTED_BYTES), "repeated-spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for s in spans or []:
        if out and s["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], s["end"])
        else:
            out.append((s["start"], s["end"]))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the given ranges."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Every document's size, removed byte ranges and remaining bytes."""
    texts = select_texts(docs, id_col, text_col).withColumn("key", text_key(F.col("text")))
    marked = join_some(texts, repeated_spans(docs, length, text_col, largest_group), "key", "left").select("doc_id", "text", "spans")

    def run(batches):
        for batch in batches:
            data, spans = [t.encode() for t in batch["text"]], [merged(s) for s in batch["spans"]]
            yield {
                "doc_id": batch["doc_id"], "n_bytes": [len(d) for d in data],
                "spans": [[{"start": a, "end": b} for a, b in own] for own in spans], "kept": [without(d, s) for d, s in zip(data, spans)],
            }

    return map_rows(marked, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans {SPANS}, kept binary", run)


def strip_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of its text; characters cut in two go as well."""
    spans = repeated_spans(docs, length, text_col).select(F.col("key").alias("_text_key"), F.col("spans").alias("_repeated"))
    cut = F.udf(lambda text, own: None if own is None else without(text.encode(), merged(own)).decode(errors="ignore"), "string", useArrow=True)
    marked = join_some(docs.withColumn("_text_key", text_key(F.coalesce(docs[text_col], F.lit("")))), spans, "_text_key", "left")
    # Only texts with repeats are handed to Python.
    repeats = F.col("_repeated").isNotNull()
    text = F.when(repeats, cut(F.when(repeats, marked[text_col]), "_repeated")).otherwise(marked[text_col])
    return marked.select(*(text.alias(c) if c == text_col else marked[c] for c in docs.columns))
