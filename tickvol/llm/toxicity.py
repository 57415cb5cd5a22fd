"""Score texts for toxicity by their maximum-scoring passages.

From labelled texts, each word gets the log-odds of occurring in toxic rather than
clean text, under a Dirichlet prior that gives both kinds of text the same share of
every word. It draws rare words towards zero, so they cannot score high by chance, while
a few dozen toxic texts suffice to learn from. Words without a clear lean count as one
kind of word with a slightly negative score. A linear scan then finds all maximal passages of
positive total. How high such passages reach in clean text follows an extreme-value
law in the passage's score and the text's length; its scale is fitted on the clean
labelled texts. The sum of the best passages gives the chance that a clean text
looks so, and with the share of toxic texts the score.

A null or empty text scores as a text without any passage, and equal texts score alike.
Labels that are null or whose document is missing teach nothing; without any toxic label
all scores are 0. An empty table gives an empty table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, select_texts, stored, text_key

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts learned from; more are thinned out by a hash of their id.
LABELLED_TEXTS = 40_000
#: Weight of the prior: each word starts as if seen in so many texts, toxic ones in their usual share.
PRIOR_TEXTS = 3.0
#: Log-odds below which a word says more about its language or topic than about toxicity, and toxic texts it must occur in.
LEAST_LEAN, LEAST_TEXTS = 2.25, 2
#: The extreme-value law is fitted to passages from this score on; lower ones prove nothing.
CALIBRATED_FROM = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the cost of any other word, the share of toxic texts, and the law's scale and decay."""

    scores: dict[str, float]
    other: float
    prior: float
    scale: float = 1.0
    decay: float = 1.0


def passages(words: list[str], scores: dict[str, float], other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring passages (score, first word, end word), in one pass.

    A candidate is kept with the running totals before and after it. A new one absorbs
    earlier candidates as long as that raises its own score.
    """
    found: list[tuple[float, float, int, int, int]] = []  # before, after, first, end, nearest candidate that began lower
    total, last = 0.0, 0
    for i, word in enumerate(words):
        if word not in scores:
            continue
        before = total - other * (i - last)
        total, last = before + scores[word], i + 1
        first = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= before:
                j = found[j][4]
            if j < 0 or found[j][1] >= total:
                found.append((before, total, first, i + 1, j))
                break
            before, first = found[j][0], found[j][2]
            del found[j:]
    return [(after - before, first, end) for before, after, first, end, _ in found]


def chance_in_clean_text(scores: list[float], n_words: int, scale: float, decay: float) -> float:
    """Chance that clean text of this length holds passages that score so high together.

    Sum statistic of the r best passages, for the r that speaks most clearly.
    """
    best, total = 0.0, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += decay * score - math.log(scale * n_words)
        if total <= r:
            break
        log_chance = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
        best = min(best, log_chance + r * math.log(2))
    return math.exp(best)


def score_words(words: list[str], model: ToxicityModel) -> tuple[float, list[tuple[float, int, int]]]:
    """Posterior that a text is toxic, and its passages."""
    found = passages(words, model.scores, model.other)
    chance = chance_in_clean_text([f[0] for f in found if f[0] >= CALIBRATED_FROM], max(1, len(words)), model.scale, model.decay)
    return (model.prior / (model.prior + (1 - model.prior) * chance) if model.prior else 0.0), found


def fit(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS, label_col: str = "toxic",
        id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most about ``limit`` labelled texts; equal texts count once."""
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).dropna()
    share = min(1.0, limit / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = select_texts(docs, id_col, text_col).join(F.broadcast(sample), "doc_id")
    texts = stored(texts.groupBy(text_key(F.col("text")).alias("key")).agg(F.first("text").alias("text"), F.max("label").alias("label")), "labelled-texts")

    def count_words(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(set(WORD.findall(text.lower())))
            words = list(toxic.keys() | clean.keys())
            yield {"word": words, "toxic": [toxic[w] for w in words], "clean": [clean[w] for w in words]}

    words = map_rows(texts, "word string, toxic long, clean long", count_words)
    words = stored(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "labelled-words")
    n_toxic, n_clean = (x or 0 for x in words.agg(F.sum("toxic"), F.sum("clean")).first())
    n_texts, toxic_texts = texts.agg(F.count("*"), F.sum(F.signum("label"))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 0.0, (toxic_texts or 0) / max(1, n_texts))

    usual = n_toxic / (n_toxic + n_clean)
    lean = F.log((F.col("toxic") + PRIOR_TEXTS * usual) / n_toxic) - F.log((F.col("clean") + PRIOR_TEXTS * (1 - usual)) / n_clean)
    clear = words.where((F.col("toxic") >= LEAST_TEXTS) & (lean > LEAST_LEAN)).select("word", "toxic", "clean", lean.alias("lean")).collect()
    rest = [(n - sum(r[c] for r in clear)) / n for c, n in (("toxic", n_toxic), ("clean", n_clean))]
    model = ToxicityModel({r["word"]: r["lean"] for r in clear}, max(1e-4, math.log(rest[1] / rest[0])), toxic_texts / n_texts)

    def count_passages(batches):
        for batch in batches:
            split = [WORD.findall(t.lower()) for t in batch["text"]]
            high = [[p[0] - CALIBRATED_FROM for p in passages(w, model.scores, model.other) if p[0] >= CALIBRATED_FROM] for w in split]
            yield {"high": [len(h) for h in high], "excess": [sum(h) for h in high], "words": [len(w) for w in split]}

    counted = map_rows(texts.where("label = 0").select("text"), "high long, excess double, words long", count_passages)
    high, excess, n_words = (x or 0 for x in counted.agg(F.sum("high"), F.sum("excess"), F.sum("words")).first())
    decay = min(1.0, (high + 1) / (excess + 1))
    scale = (high + 1) / max(1, n_words) * math.exp(decay * CALIBRATED_FROM)
    return replace(model, scale=scale, decay=decay)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's score and its passages, as ranges of words with their own scores."""
    texts = select_texts(docs, id_col, text_col)

    def run(batches):
        for batch in batches:
            scored = [score_words(WORD.findall(t.lower()), model) for t in batch["text"]]
            yield {
                "doc_id": batch["doc_id"], "score": [s for s, _ in scored],
                "passages": [[dict(zip(("score", "first_word", "end_word"), p)) for p in found] for _, found in scored],
            }

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, f"doc_id {kind}, score double, passages array<struct<score:double,first_word:int,end_word:int>>", run)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, whole and unchanged."""
    toxic = F.udf(lambda text: score_words(WORD.findall((text or "").lower()), model)[0] >= threshold, "boolean", useArrow=True)
    return docs.where(~toxic(docs[text_col]))
