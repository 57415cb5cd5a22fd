"""Find and remove benchmark items that leaked into documents.

The words of all items go into one suffix automaton: a graph that holds every run of
item words once, in space that grows with the items' length. A document is streamed
through it word by word; the automaton's state always stands for the longest run of item
words that ends at the current one. Wherever that run covers a whole window of an item,
its words are hit.

A window is ``window`` consecutive words of an item; an item of fewer words is one window.
Words are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.

Items are a given query set, of any size: they come in blocks of a bounded number of words,
each of which gets one pass over the documents. A longer item is cut into overlapping
pieces, so no window is lost.

Null texts have no words, an empty table of items hits nothing, and repeated documents are
judged one by one. Items with equal ids count as one; a null id is named ``null``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, select_texts, stored, text_key

#: The words in a text as it stands, before A-Z are lower-cased.
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and blanks every ASCII character that is not part of a word.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

FOUND = "n_words long, hits array<struct<first: long, last: long>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Automaton:
    """Suffix automaton over the word numbers of all items of a block."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.number.setdefault(w, len(self.number)) for w in words]) for item, words in items]
        for _, words in coded:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows = self._mark(coded, window)

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, holding no longer run than that step makes."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the item whose words so far end in state ``last``."""
        if word in self.next[last]:
            return self._split(last, word)
        added, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word)
        return added

    def _mark(self, coded: list[tuple[str, list[int]]], window: int) -> list[tuple]:
        """Per state the windows that end its runs, as (words, items), shortest first."""
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        home = list(range(len(self.next)))  # where a run's last ``window`` words are held
        for state in by_length:
            if self.length[self.link[state]] >= window:
                home[state] = home[self.link[state]]
        owners: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item, words in coded:
            state, size = 0, min(window, len(words))
            for at, word in enumerate(words, start=1):
                state = self.next[state][word]
                if at >= size:
                    owners[home[state], size].add(item)
        same: dict[frozenset, frozenset] = {}
        own = defaultdict(list)
        for (state, size), items in sorted(owners.items(), key=lambda o: o[0]):
            key = frozenset(items)
            own[state].append((size, same.setdefault(key, key)))
        marks: list[tuple] = [()] * len(self.next)
        for state in by_length:
            inherited = marks[self.link[state]]
            marks[state] = inherited + tuple(own[state]) if state in own else inherited
        return marks

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges (first, last) of the words inside windows, and the items whose windows occur."""
        hits, groups, state, matched = [], set(), 0, 0
        following, link, length, windows = self.next, self.link, self.length, self.windows
        for at, word in enumerate(map(self.number.get, words)):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word not in following[state]:
                continue
            state, matched = following[state][word], matched + 1
            if windows[state]:
                covered = 0
                for size, items in windows[state]:
                    if size <= matched:
                        covered = size
                        groups.add(items)
                if covered:
                    add_range(hits, at - covered + 1, at)
        return hits, set().union(*groups)


def add_range(ranges: list[tuple[int, int]], first: int, last: int) -> None:
    """Add a range that ends last of all, joining those that it touches."""
    while ranges and ranges[-1][1] >= first - 1:
        first = min(first, ranges.pop()[0])
    ranges.append((first, last))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges, key=lambda r: r[1]):
        add_range(out, first, last)
    return out


def _blocks(items: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words in blocks of at most ``block_words``, long items cut into overlapping pieces."""
    piece = max(block_words // 2, window)

    def cut(batches):
        for batch in batches:
            out = defaultdict(list)
            for item, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                for start in range(0, max(len(words) - window, 0) + 1, piece - window + 1):
                    part = words[start : start + piece]
                    if part:
                        out["item"].append(item)
                        out["words"].append(b" ".join(part).decode())
            if out:
                yield out

    pieces = map_rows(items.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), "item string, words string", cut)
    block, held = [], 0
    for row in stored(pieces, "benchmark").toLocalIterator():
        words = row["words"].encode().split()
        if block and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((row["item"], words))
        held += len(words)
    if block:
        yield block


def _searched(docs: DataFrame, block: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """Adds what one block of items hits to what earlier blocks have hit."""
    items = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches):
        automaton = Automaton(items.value, window)
        for batch in batches:
            out = defaultdict(list)
            for i, text in enumerate(batch["text"]):
                words = words_of(text)
                hits, found = automaton.search(words)
                if "hits" in batch:
                    hits = _merged([*((h["first"], h["last"]) for h in batch["hits"][i]), *hits])
                    found.update(batch["items"][i])
                out["n_words"].append(len(words))
                out["hits"].append([{"first": first, "last": last} for first, last in hits])
                out["items"].append(sorted(found))
            yield {**batch, **out}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, f"doc_id {id_type}, text string, {FOUND}", search)


def find_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_words: int = 250_000,
) -> DataFrame:
    """Every document with its number of words, the ranges of hit words and the items that leaked into it.

    Returns ``doc_id, text, n_words, hits, items``; ``hits`` counts words from 0, both ends included.
    A block's automaton takes about 1 KB of a Python worker's memory for each of its words.
    """
    found = select_texts(docs, id_col, text_col)
    blocks = _blocks(select_texts(items, item_id_col, item_text_col), window, block_words)
    found = _searched(found, next(blocks, []), window)
    for block in blocks:
        found = _searched(stored(found, "leaks"), block, window)
    return found


def without_leaks(text: str, hits: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words; what stands around them stays."""
    words = [m.span() for m in ORIGINAL_WORD.finditer(text)]
    edges = [0, *(edge for first, last in hits for edge in (words[first][0], words[last][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, longest: int = 10, coverage: float = 0.5, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without what leaked into their texts.

    Hit ranges of at least ``longest`` words are taken out of a text. Documents in which more
    than the share ``coverage`` of all words is hit are dropped. All other rows stay as they are.
    """
    found = find_leaks(docs, items, window, text_col, text_col, item_id_col, item_text_col).where("size(hits) > 0")

    def cut(batches):
        for batch in batches:
            out = defaultdict(list)
            for text, n_words, hits in zip(batch["text"], batch["n_words"], batch["hits"]):
                ranges = [(h["first"], h["last"]) for h in hits]
                sizes = [last - first + 1 for first, last in ranges]
                out["cut"].append(without_leaks(text, [r for r, size in zip(ranges, sizes) if size >= longest]))
                out["dropped"].append(sum(sizes) > coverage * n_words)
            yield {"key": batch["key"], **out}

    leaked = found.groupBy(text_key(F.col("text")).alias("key")).agg(*(F.first(c).alias(c) for c in ("text", "n_words", "hits")))
    changes = stored(map_rows(leaked, "key binary, cut string, dropped boolean", cut), "leaked-texts")
    marked = docs.join(changes, text_key(docs[text_col]) == changes["key"], "left").where(~F.coalesce(changes["dropped"], F.lit(False)))
    return marked.select(*(F.coalesce(changes["cut"], docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns))
