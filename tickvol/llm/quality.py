"""Quality rules: does a text look like text of any of the corpus's languages?

Two histograms of every text are held against those of each language in the corpus:
the shares of character classes, and the shares of common words. The Jensen-Shannon
distance to the nearest language tells junk from prose without trusting the text's
own language label. Plain counts catch what repeats itself. Short texts have unsteady
histograms, so each comparison has a minimum length.

Common words are those that make up at least ``COMMON_SHARE`` of a language's words in the
corpus. Every language with ``LEAST_REFERENCE`` words becomes a reference, however small its
share of the texts. Texts in rarer languages are judged by all but their words.

Everything is a DataFrame expression. Texts are read twice: for the common words, and into
a small table of counts; the references are sums over that table. Null and empty texts have no
words and fail. Texts without a language are judged like all others but shape no
reference; without any reference the base rules decide alone. Repeated rows are judged
each; an empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import BLANK, stored

#: A text fails below so many words, or if a larger share of them repeats.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Words that make a language a reference, and the share of them that makes a word common (so 200 at most are).
LEAST_REFERENCE, COMMON_SHARE = 1_000, 0.005
#: Lengths from which the histograms are compared, and the distances that a text may have.
LEAST_CHARS_COMPARED, LEAST_WORDS_COMPARED = 200, 100
CHARACTER_DISTANCE, WORD_DISTANCE = 0.25, 0.24
CLASSES = ("n_letters", "n_blanks", "n_symbols", "n_others")
#: Repeated windows looked up one by one; more are found by sorting all windows.
FEW_WINDOWS = 40


@dataclass(frozen=True)
class References:
    """By language: the shares of the character classes, and of the common words and all others."""

    characters: dict[str, list[float]]
    words: dict[str, list[float]]


def left_after(text: Column, pattern: str) -> Column:
    """Characters left when ``pattern`` is taken out."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more in the text."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def places(hashes: Column, again: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        some = F.filter(numbered, lambda x: F.array_contains(again, x["window"]))
        by_window = F.transform(F.array(F.sort_array(numbered)), lambda s: F.filter(
            s, lambda x, i: F.coalesce(x["window"] == F.get(s, i + 1)["window"], F.lit(False)) | F.coalesce(x["window"] == F.get(s, i - 1)["window"], F.lit(False))))
        return F.sort_array(F.transform(F.when(F.size(again) <= FEW_WINDOWS, some).otherwise(F.get(by_window, 0)), lambda x: x["at"]))

    def covered(hashes: Column) -> Column:
        again = F.get(F.transform(F.array(F.sort_array(hashes)), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1)))), 0)
        found = F.get(F.transform(F.array(again), lambda a: F.when(F.size(a) > 0, places(hashes, a))), 0)
        return F.aggregate(
            found, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n"), (at + 3).alias("end")), lambda a: a["n"],
        )

    counted = F.get(F.transform(F.array(hashes), covered), 0)
    return F.when(F.size(words) > 3, F.coalesce(counted, F.lit(0))).otherwise(0).cast("long")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{BLANK}]+"), "")


def common_words(texts: DataFrame) -> list[str]:
    """The words, made of letters, that are common in some language of the corpus."""
    each = texts.where("lang IS NOT NULL").select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    counts = each.groupBy("lang", "word").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n_words")).where(F.col("n_words") >= LEAST_REFERENCE)
    common = counts.join(sizes, "lang").where(F.col("n") >= COMMON_SHARE * F.col("n_words"))
    return sorted({r["word"] for r in common.select("word").collect() if r["word"].isalpha()})


def measured(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Every text's counts, and how often it uses each common word (``common``: place in the vocabulary and number)."""
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    places = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    split = texts.withColumn("words", words_of(text)).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
    )
    used = F.transform(F.array(F.filter(words, lambda w: w.isin(vocabulary))), lambda own: F.transform(
        F.array_distinct(own), lambda w: F.struct(
            (F.array_position(places, w) - 1).cast("int").alias("place"), (F.size(own) - F.size(F.array_remove(own, w))).alias("n"))))
    counted = split.select(
        *(c for c in texts.columns if c != "text"),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        left_after(text, "[^#*$%&|<>]+").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        left_after(text, rf"[\p{{L}}{BLANK}#*$%&|<>]+").alias("n_others"),
        F.length(text).cast("long").alias("n_chars"),
        F.get(used, 0).alias("common"),
    )
    return counted.withColumns({
        "n_blanks": F.col("n_chars") - F.col("word_chars"),
        "n_letters": F.col("word_chars") - F.col("n_symbols") - F.col("n_others"),
    })


def references(counts: DataFrame, vocabulary: list[str]) -> References:
    """Histograms of each language with enough words."""
    known = counts.where("lang IS NOT NULL")
    sums = known.groupBy("lang").agg(*(F.sum(c).alias(c) for c in (*CLASSES, "n_words")))
    rows = sums.where(F.col("n_words") >= LEAST_REFERENCE).collect()
    words = {r["lang"]: [0.0] * len(vocabulary) for r in rows}
    common = known.where(F.col("lang").isin(list(words))).select("lang", F.explode("common").alias("c"))
    totals = {r["lang"]: r["n_words"] for r in rows}
    for r in common.groupBy("lang", "c.place").agg(F.sum("c.n").alias("n")).collect():
        words[r["lang"]][r["place"]] = r["n"] / totals[r["lang"]]
    return References(
        {r["lang"]: [r[c] / max(1, sum(r[k] for k in CLASSES)) for c in CLASSES] for r in rows},
        {lang: [*own, 1 - sum(own)] for lang, own in words.items()},
    )


def _gain(p: Column, q: Column) -> Column:
    """What a bin adds to twice the divergence, beyond the q that an empty bin adds."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0) - q


def nearest(distances: list[Column]) -> Column:
    return F.least(F.lit(1.0), *(distances or [F.lit(1.0)]))


def character_distance(known: References) -> Column:
    """Jensen-Shannon distance of the character classes to the nearest language."""
    size = F.greatest(F.col("n_chars"), F.lit(1))
    return nearest([
        F.sqrt(F.greatest(F.lit(0.0), (sum((_gain(F.col(c) / size, F.lit(q)) for c, q in zip(CLASSES, own)), F.lit(0.0)) + 1) / 2))
        for own in known.characters.values()
    ])


def word_distance(known: References) -> Column:
    """Jensen-Shannon distance of the common words to the nearest language, from ``bins`` of (place, share)."""

    def distance(shares: Column) -> Column:
        gains = F.aggregate("bins", F.lit(0.0), lambda a, b: a + _gain(b["share"], F.get(shares, b["place"])))
        return F.sqrt(F.greatest(F.lit(0.0), (gains + 1) / 2))

    return nearest([distance(F.array(*map(F.lit, own))) for own in known.words.values()])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every document's counts, distances and verdict (``kept``)."""
    texts = docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), docs[lang_col].cast("string").alias("lang")
    )
    vocabulary = common_words(texts)
    counts = stored(measured(texts, vocabulary), "text-counts")
    known = references(counts, vocabulary)
    size = F.greatest(F.col("n_words"), F.lit(1))
    used = F.aggregate("common", F.lit(0), lambda a, c: a + c["n"])
    rest = F.struct(F.lit(len(vocabulary)).alias("place"), ((F.col("n_words") - used) / size).alias("share"))
    bins = F.transform("common", lambda c: F.struct(c["place"].alias("place"), (c["n"] / size).alias("share")))
    compared = counts.withColumn("bins", F.concat(bins, F.array(rest))).withColumns(
        {"character_distance": character_distance(known), "word_distance": word_distance(known)}
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    odd = (F.col("n_chars") >= LEAST_CHARS_COMPARED) & (F.col("character_distance") > CHARACTER_DISTANCE)
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(known.words))
    odd |= comparable & (F.col("n_words") >= LEAST_WORDS_COMPARED) & (F.col("word_distance") > WORD_DISTANCE)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (~odd if known.words else F.lit(True))).alias("kept"), "character_distance", "word_distance",
    )
