"""Byte-level BPE encoding and decoding of whole documents.

A text is split by the vocabulary's pattern; every match is encoded by itself. The
merging is relational: inside each task a recursive DuckDB query holds one row per
token position, joins neighbouring tokens to the merge table and contracts each
word's leftmost pair of minimum rank until no pair of any word merges. Ordered
aggregation gives a word's ids and, from the vocabulary's bytes, decodes them. Each
distinct word is worked out once per worker, so the query's input grows with the
vocabulary of the texts, not with their length.

Null and empty texts have no tokens; white space is text like any other; repeated
rows are encoded each; an empty table gives an empty table.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickvol.llm.rows import map_rows, portions, select_texts

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Unknown words encoded by one query.
WORDS_PER_QUERY = 50_000

#: A place is a word's number and a byte position in it; ``start`` has one token a byte.
MERGE_WORDS = """
WITH RECURSIVE merged(place, id, done) AS (
  SELECT place, id, false FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT place, id, lead(id) OVER o AS next_id, lead(place) OVER o AS next_place
     FROM merged WHERE NOT done WINDOW o AS (ORDER BY place)),
   ranked AS (
     SELECT place >> 32 AS word, next_place, (m.id << 32) | (place & 4294967295) AS rank_place
     FROM pairs JOIN merges m ON m.pair = ((pairs.id << 32) | next_id) WHERE (place >> 32) = (next_place >> 32)),
   lowest AS (
     SELECT word, min(rank_place) AS low, arg_min(next_place, rank_place) AS gone FROM ranked GROUP BY word)
   SELECT place, CASE WHEN (place & 4294967295) = (low & 4294967295) THEN low >> 32 ELSE id END, low IS NULL
   FROM pairs LEFT JOIN lowest ON word = (place >> 32) WHERE low IS NULL OR place <> gone)
)
SELECT list(id ORDER BY place) AS ids, string_agg(bytes, '' ORDER BY place) AS hex
FROM merged JOIN vocabulary USING (id) WHERE done GROUP BY place >> 32 ORDER BY place >> 32
"""

JOIN_BYTES = """
SELECT string_agg(bytes, '' ORDER BY pos) AS hex
FROM (SELECT seq, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM sequences) JOIN vocabulary USING (id)
GROUP BY seq ORDER BY seq
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (one base64 token and its rank per line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteBpe:
    """Encodes and decodes with one rank file; a worker process keeps it between tasks."""

    def __init__(self, ranks_file: str):
        self.ranks = read_ranks(ranks_file)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._load("merges", pair=[p for p, _ in pairs], id=[r for _, r in pairs])
        self._load("vocabulary", id=list(self.ranks.values()), bytes=[t.hex() for t in self.ranks])

    def _load(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def merge(self, words: list[bytes]) -> tuple[list[np.ndarray], list[bytes]]:
        """The ids of each non-empty word, and the bytes that these ids stand for."""
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        self._load(
            "start", place=(np.repeat(np.arange(len(words)), lengths) << 32) + np.arange(ends[-1]) - np.repeat(ends - lengths, lengths),
            id=self.byte_ids[np.frombuffer(b"".join(words), np.uint8)],
        )
        found = self.db.execute(MERGE_WORDS).fetchnumpy()
        return found["ids"], [bytes.fromhex(h) for h in found["hex"]]

    def decode(self, sequences: list[list[int]]) -> list[bytes]:
        """The bytes of each id sequence."""
        filled = [i for i, ids in enumerate(sequences) if len(ids)]
        out = [b""] * len(sequences)
        if filled:
            self._load("sequences", seq=filled, ids=pa.array([sequences[i] for i in filled], pa.list_(pa.int64())))
            for i, row in zip(filled, self.db.execute(JOIN_BYTES).fetchnumpy()["hex"]):
                out[i] = bytes.fromhex(row)
        return out

    def learn(self, words: set[str]) -> None:
        """Remember the ids and the decoded bytes of words not met before."""
        new = [w for w in words if w not in self.ids]
        if len(self.ids) + len(new) > REMEMBERED_WORDS:
            self.ids.clear()
            self.decoded.clear()
            new = list(words)
        for at in range(0, len(new), WORDS_PER_QUERY):
            part = new[at : at + WORDS_PER_QUERY]
            ids, decoded = self.merge([w.encode() for w in part])
            self.ids.update(zip(part, (np.asarray(i, np.int32).tobytes() for i in ids)))
            self.decoded.update(zip(part, decoded))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
        """Ids of each text, and the bytes they decode to."""
        split = [self.split(t) for t in texts]
        self.learn(set().union(*split))
        return [
            (np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32), b"".join(map(self.decoded.__getitem__, words)))
            for words in split
        ]


@lru_cache(maxsize=1)
def _codec(ranks_file: str) -> ByteBpe:
    return ByteBpe(ranks_file)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, and as ``decoded`` the bytes that these ids stand for."""
    texts = select_texts(docs, id_col, text_col)

    def run(batches):
        codec = _codec(ranks_file)
        for batch in batches:
            for a, b in portions(batch["text"]):
                coded = codec.encode(batch["text"][a:b])
                yield {"doc_id": batch["doc_id"][a:b], "ids": [c[0] for c in coded], "decoded": [c[1] for c in coded]}

    return map_rows(texts, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary", run)


def decode(tokens: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes of stored id sequences; a null sequence counts as empty."""
    ids = tokens.select(tokens[id_col].alias("doc_id"), tokens[ids_col].cast("array<int>").alias("ids"))

    def run(batches):
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "decoded": _codec(ranks_file).decode([i or [] for i in batch["ids"]])}

    return map_rows(ids, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, decoded binary", run)
