"""Pack tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, not on the documents: a
best-fit-decreasing plan over at most ``size`` distinct lengths says which ranks of
each length go to which sequences. Every piece then finds its place by joining its
rank within its length to the plan, so no task ever sees all documents.

Documents longer than a sequence are cut into full pieces; only the first piece may
be shorter. The vocabulary's added tokens, such as ``<|endoftext|>``, are single tokens
wherever a text holds them. Null and empty texts hold the end token alone. Repeated rows and
repeated ids are packed as often as they occur. An empty table gives an empty table.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.llm.bpe import SPLIT_PATTERN, read_ranks
from tickvol.llm.rows import map_rows, select_texts, stored

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, part int, nth long"
#: Up to so many (task, length) starts are broadcast; beyond that Spark shuffles the join.
BROADCAST_STARTS = 1_000_000


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    """The vocabulary of a rank file, with the added tokens of the JSON file beside it."""
    with open(ranks_file.removesuffix(".tiktoken") + ".json", encoding="utf-8") as file:
        added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens=added)


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of ``n`` tokens: all full but possibly the first."""
    first = n if n <= size else n % size or size
    return [(0, first), *((a, a + size) for a in range(first, n, size))]


def tokenized_pieces(docs: DataFrame, ranks_file: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece, numbered (``nth``) among the pieces of its length in its task (``part``)."""
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()) + (", ids array<int>" if with_ids else "")

    def run(batches):
        encoding, part, seen = _encoding(ranks_file), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            out = defaultdict(list)
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32(end_id)).astype("<u4")
                for piece, (a, b) in enumerate(cut(len(ids), size)):
                    row = (doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, int(seen[b - a]))
                    for name, value in zip(("doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"), row):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(ids[a:b].astype(np.int32))
                    seen[b - a] += 1
            if out:
                yield out

    return map_rows(docs, schema, run)


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over a length histogram.

    Returns rows (length, first_rank, end_rank, per_sequence, first_sequence, offset):
    the ranks from ``first_rank`` up to ``end_rank`` of a length fill consecutive
    sequences from ``first_sequence`` on, ``per_sequence`` in each, from ``offset`` on.
    Equal lengths move together, so the plan's size depends on ``size`` alone.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> ranges of sequences
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, ranges in free.items() if r >= length and ranges), default=size)
            each = room // length
            if free[room]:
                first, many = free[room].pop()
            else:
                first, many = opened, -(-left // each)
                opened += many
            full = min(many, left // each)
            runs = [(full, each)] if full else []
            if full < many and left > full * each:
                runs.append((1, left - full * each))
            for sequences, items in runs:
                rank = counts[length] - left
                plan.append((length, rank, rank + sequences * items, items, first, size - room))
                free[room - items * length].append((first, sequences))
                first, many, left = first + sequences, many - sequences, left - sequences * items
            if many:
                free[room].append((first, many))
    return plan


def pack(
    docs: DataFrame, ranks_file: str, size: int = 1024, end_id: int = 2, with_ids: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset and, unless
    ``with_ids`` is off, the token ids themselves.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(select_texts(docs, id_col, text_col), ranks_file, size, end_id, with_ids), "pieces")
    counted = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, size), "length long, first_rank long, end_rank long, each long, first_sequence long, room_from long"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counted.count() <= BROADCAST_STARTS:
        starts = F.broadcast(starts)
    ranked = pieces.join(starts, ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first_rank AND rank < end_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("room_from") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
        *(["ids"] if with_ids else []),
    )
