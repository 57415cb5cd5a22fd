"""Label the languages of a text, span by span.

Each word is scored for every language by the letter trigrams learned from texts of
known language. The script of its letters first narrows the candidates: a language
that is not written in it is out. A Viterbi pass over the words then finds the best
sequence of languages, in which every switch costs a fixed penalty, so single odd
words do not break a span. Texts in which no switch can pay skip that pass; all others
of a batch advance together, word by word.

A text without any letter is undetermined (``und``, score 0), and so is every text if
nothing was there to learn from. Null languages teach nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, portions, select_texts

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Texts learned from, shared out evenly among the languages; what small languages leave over goes to larger ones.
KNOWN_TEXTS = 20_000
#: Each language's quota is at least this, however many languages there are.
LEAST_QUOTA = 200
#: Log-probability that a switch of language must gain.
SWITCH_PENALTY = 12.0
#: What a language loses on a word in a script it is not written in.
FOREIGN_SCRIPT = 50.0
#: Share of a language's words from which a script counts as its own.
OWN_SCRIPT_SHARE = 0.05
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Scores of words by languages worked out in one step.
SCORED_AT_ONCE = 200_000

#: First code point of each range of letters, and its script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
STARTS = [start for start, _ in SCRIPTS]


def scripts_of(words: list[str]) -> np.ndarray:
    """The place in ``SCRIPTS`` of each word's first letter."""
    return np.searchsorted(STARTS, [ord(w[0]) for w in words], side="right") - 1


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter trigrams of all words with their borders, as numbers, and where each word's own begin."""
    codes = np.frombuffer(f" {' '.join(words)} ".lower().encode("utf-32-le"), "<u4").astype(np.int64)
    middle = np.flatnonzero(codes[1:-1] != ord(" ")) + 1
    before = codes[middle - 1]
    return before << 42 | codes[middle] << 21 | codes[middle + 1], np.flatnonzero(before == ord(" "))


@dataclass
class LanguageModel:
    """Trigram log-probabilities by language, and what a word in each script costs it.

    ``log_shares`` has one row for each of the sorted ``keys`` and a last one for all other trigrams.
    """

    languages: list[str]
    keys: np.ndarray
    log_shares: np.ndarray
    foreign: np.ndarray
    known: dict[str, int] | None = None
    table: np.ndarray | None = None

    def score_words(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text the scores of its words (words x languages)."""
        if not self.known or len(self.known) > REMEMBERED_WORDS:
            self.known, self.table = defaultdict(), np.zeros((0, len(self.languages)))
            self.known.default_factory = self.known.__len__  # a new word gets the next row
        rows = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]
        new, size = list(islice(self.known, len(self.table), None)), max(1, SCORED_AT_ONCE // len(self.languages))
        scored = [self.table]
        for at in range(0, len(new), size):
            part = new[at : at + size]
            found, begins = trigrams(part)
            lines = np.searchsorted(self.keys, found)
            lines[np.append(self.keys, -1)[lines] != found] = len(self.keys)
            scored.append(np.add.reduceat(self.log_shares[lines], begins) + self.foreign[scripts_of(part)])
        self.table = np.concatenate(scored)
        return [self.table[own] for own in rows]


def sampled_shares(counts: dict[str, int], limit: int) -> dict[str, float]:
    """The share of each language's texts to learn from: all texts of languages below their quota."""
    shares, left = {}, float(limit)
    for i, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        quota = max(LEAST_QUOTA, left / (len(counts) - i))
        shares[lang] = min(1.0, quota / max(1, n))
        left -= min(n, quota)
    return shares


def fit(docs: DataFrame, limit: int = KNOWN_TEXTS, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``limit`` texts of known language, or ``LEAST_QUOTA`` a language if that is more.

    Larger languages are thinned out by a hash of their texts.
    """
    known = docs.select(docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    shares = docs.sparkSession.createDataFrame(list(sampled_shares(counts, limit).items()), "lang string, share double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * (1 << 40)
    sample = known.join(F.broadcast(shares), "lang").where(drawn).select("text", "lang").dropDuplicates()

    def count(batches):
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                words[lang].update(WORD.findall(text))
            out = defaultdict(list)
            for lang, own in words.items():
                if own:
                    n = np.fromiter(own.values(), np.int64, len(own))
                    found, begins = trigrams(list(own))
                    items = np.concatenate([found, -1 - scripts_of(list(own))])
                    items, place = np.unique(items, return_inverse=True)
                    totals = np.bincount(place, np.concatenate([np.repeat(n, np.diff(begins, append=len(found))), n]))
                    for name, values in (("lang", [lang] * len(items)), ("item", items.tolist()), ("n", totals.astype(int).tolist())):
                        out[name] += values
            if out:
                yield out

    # An item is a trigram, or below zero a range of letters.
    rows = map_rows(sample, "lang string, item long, n long", count).groupBy("lang", "item").agg(F.sum("n").alias("n")).collect()
    languages, items = sorted({r["lang"] for r in rows}), sorted({r["item"] for r in rows})
    place, line = ({x: i for i, x in enumerate(own)} for own in (languages, items))
    counts = np.zeros((len(items), len(languages)))
    for r in rows:
        counts[line[r["item"]], place[r["lang"]]] = r["n"]
    keys = np.array([i for i in items if i >= 0], np.int64)
    scripts = {name: np.zeros(len(languages)) for _, name in SCRIPTS}
    for item, n in zip(items, counts[: len(items) - len(keys)]):
        scripts[SCRIPTS[-1 - item][1]] += n
    counts = counts[len(items) - len(keys) :]
    total, words = counts.sum(axis=0) + 0.5 * (len(keys) + 1), sum(scripts.values())
    costs = {
        name: np.where(n < OWN_SCRIPT_SHARE * words, -FOREIGN_SCRIPT, 0.0) if n.any() else np.zeros(len(languages))
        for name, n in scripts.items()
    }
    return LanguageModel(
        languages, keys, np.log((np.vstack([counts, np.zeros(len(languages))]) + 0.5) / total), np.array([costs[name] for _, name in SCRIPTS])
    )


def without_switch(scores: np.ndarray, penalty: float) -> int | None:
    """The language of a whole text, if no run of words gains more from others than a switch costs."""
    best = int(scores.sum(axis=0).argmax())
    others = np.delete(scores, best, axis=1)
    if others.size:
        total = np.cumsum(others.max(axis=1) - scores[:, best])
        if (total - np.minimum(0, np.minimum.accumulate(np.append(0.0, total[:-1])))).max() > penalty:
            return None
    return best


def best_languages(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language of every word of every text; ``scores`` holds one array (words x languages) a text."""
    whole = [without_switch(s, penalty) for s in scores]
    mixed = iter(mixed_languages([s for s, lang in zip(scores, whole) if lang is None], penalty))
    return [next(mixed) if lang is None else np.full(len(s), lang, np.int16) for s, lang in zip(scores, whole)]


def mixed_languages(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Viterbi over the words of every text, all texts advancing together."""
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    steps = int(lengths[0]) if len(order) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than the step
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    flat = np.concatenate([scores[i] for i in order]) if steps else np.zeros((0, 1))
    moved, source = np.zeros(flat.shape, bool), np.zeros(len(flat), np.int16)
    value = np.zeros((len(order), flat.shape[1]))
    for step in range(steps):
        n, at = active[step], begins[: active[step]] + step
        own = value[:n]
        if step:
            best = own.argmax(axis=1)
            switch = own[np.arange(n), best][:, None] - penalty
            source[at], moved[at] = best, own < switch
            own = np.maximum(own, switch)
        value[:n] = own + flat[at]
    labels = np.zeros(len(flat), np.int16)
    state = value.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n, at = active[step], begins[: active[step]] + step
        labels[at] = state[:n]
        state[:n] = np.where(moved[at, state[:n]], source[at], state[:n])
    out: list[np.ndarray] = [labels[:0]] * len(order)
    for i, begin, length in zip(order, begins, lengths):
        out[i] = labels[begin : begin + length]
    return out


def spans_of(text: str, words: list[str], labels: np.ndarray, languages: list[str]) -> list[dict]:
    """Runs of one language as character ranges."""
    if not len(words):
        return []
    changes = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]]).tolist()
    if len(changes) == 1:
        edges = [(WORD.search(text).start(), text.rfind(words[-1]) + len(words[-1]))]
    else:
        places = [m.span() for m in WORD.finditer(text)]
        edges = [(places[a][0], places[b - 1][1]) for a, b in zip(changes, [*changes[1:], len(words)])]
    return [{"lang": languages[labels[a]], "start": start, "end": end} for a, (start, end) in zip(changes, edges)]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's main language, the share of its letters in it, and its spans."""
    texts = select_texts(docs, id_col, text_col)

    def predict(text: str, words: list[str], labels: np.ndarray) -> tuple[str, float, list[dict]]:
        if not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0, []
        letters = np.bincount(labels, [len(w) for w in words], len(model.languages))
        best = int(letters.argmax())
        return model.languages[best], float(letters[best] / letters.sum()), spans_of(text, words, labels, model.languages)

    def run(batches):
        for batch in batches:
            for a, b in portions(batch["text"]):
                own = batch["text"][a:b]
                if not model.languages:
                    yield {"doc_id": batch["doc_id"][a:b], "lang": [UNDETERMINED] * len(own), "score": [0.0] * len(own), "spans": [[]] * len(own)}
                    continue
                words = [WORD.findall(t) for t in own]
                found = [predict(*x) for x in zip(own, words, best_languages(model.score_words(words), SWITCH_PENALTY))]
                yield {"doc_id": batch["doc_id"][a:b], **{c: [f[i] for f in found] for i, c in enumerate(("lang", "score", "spans"))}}

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, f"doc_id {kind}, lang string, score double, spans array<struct<lang:string,start:int,end:int>>", run)
