"""Find personal data, and the words that give it away.

Patterns find the protected entities themselves: e-mail addresses, IP addresses,
card numbers and phone numbers. Other words of a text may disclose them just as well,
such as a name that always comes with the same address. How much a term reveals
is estimated from the whole corpus: the pointwise mutual information between term
and entity, as a share of the information content of the entity. Terms above
``GENERALISE`` are replaced by their kind of word, those above ``REMOVE`` by nothing,
wherever they stand in a text that holds the entity.

A term counts as evidence once for each group of near-copies, so copies of one text
prove nothing, while different texts that share a phrase count each. Texts are
near-copies if their MinHash signatures over word shingles agree in some band. Null and empty texts hold nothing; equal texts get equal spans;
an empty table gives an empty table.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, select_texts, small_side, stored, text_key
from tickvol.llm.simhash import connected

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{2,}")

#: Words of a shingle; odd factors that give the MinHash values, and values in a band.
SHINGLE, BAND = 4, 2
FACTORS = [xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(8)]
#: Distinct texts in which term and entity must have met.
LEAST_SUPPORT = 3
#: Share of an entity's texts that must hold the term.
LEAST_SHARE = 0.5
#: Disclosed share of the entity's information from which a term is generalised, or removed.
GENERALISE, REMOVE = 0.5, 0.8

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"doc_id {{id}}, key binary, n_chars long, spans array<{SPAN}>, entities array<long>"
ADDED = "array<struct<start:int,end:int,reveals:double>>"


def emails(text: str):
    """Leftmost non-overlapping addresses, in one pass over the at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        if domain:
            while start > done and text[start - 1] in LOCAL_PART:
                start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the protected entities, by kind and start."""
    spans = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def other_words(text: str, spans: list[dict]) -> list[re.Match]:
    """The words outside the entities."""
    inside = bytearray(len(text))
    for s in spans:
        inside[s["start"] : s["end"]] = b"\1" * (s["end"] - s["start"])
    return [m for m in WORD.finditer(text) if not any(inside[m.start() : m.end()])]


def find_entities(texts: DataFrame) -> DataFrame:
    """Entities of every text; ``key`` identifies the text."""

    def run(batches):
        for batch in batches:
            spans = [personal_spans(t) for t in batch["text"]]
            yield {
                "doc_id": batch["doc_id"], "key": batch["key"], "n_chars": [len(t) for t in batch["text"]],
                "spans": [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans],
                "entities": [list({_hash(f"{kind} {t[a:b].lower()}") for kind, a, b in own}) for t, own in zip(batch["text"], spans)],
            }

    return map_rows(texts, FOUND.format(id=texts.schema["doc_id"].dataType.simpleString()), run)


def texts_in_question(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Each distinct text with entities that enough texts hold to tell what discloses them (``entities``)."""
    held = found.where("size(entities) > 0").groupBy("key").agg(F.first(F.struct("n_chars", "spans", "entities")).alias("own"))
    each = held.select("key", F.explode("own.entities").alias("entity"))
    often = each.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SUPPORT).select("entity")
    kept = each.join(often, "entity").groupBy("key").agg(F.collect_list("entity").alias("entities"))
    own = stored(held.select("key", "own.n_chars", "own.spans").join(kept, "key"), "repeated-entities")
    return texts.select("key", "text").join(small_side(own), "key").dropDuplicates(["key"])


def signature_bands(text: str) -> list[int]:
    """Pairs of MinHash values: texts with nine tenths of their shingles in common nearly always share one, others hardly ever."""
    words = text.lower().split()
    shingles = [xxhash.xxh3_64_intdigest(" ".join(words[i : i + SHINGLE])) for i in range(max(1, len(words) - SHINGLE + 1))]
    hashes = np.array(shingles, np.uint64)
    lowest = [int((hashes * np.uint64(f)).min()) for f in FACTORS]
    return [_hash(f"{i} {lowest[i : i + BAND]}") for i in range(0, len(lowest), BAND)]


def with_weights(texts: DataFrame) -> DataFrame:
    """``texts`` with what each counts for as evidence (``weight``): near-copies share the weight of one text."""

    def run(batches):
        for batch in batches:
            yield {
                "key": batch["key"], "node": [int.from_bytes(k[:8], "big", signed=True) for k in batch["key"]],
                "bands": [signature_bands(t) for t in batch["text"]],
            }

    signed = stored(map_rows(texts.select("key", "text"), "key binary, node long, bands array<long>", run), "signatures")
    each = signed.select("node", F.explode("bands").alias("band"))
    lowest = each.groupBy("band").agg(F.min("node").alias("root"))
    roots = connected(each.join(lowest, "band").where("node > root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    grouped = signed.select("key", "node").join(roots, "node", "left").select("key", F.coalesce("root", "node").alias("root"))
    sizes = grouped.groupBy("root").agg((1 / F.count("*")).alias("weight"))
    return texts.join(grouped.join(sizes, "root").select("key", "weight"), "key")


def words_of(texts: DataFrame) -> DataFrame:
    """The distinct words of each text outside its entities."""

    def run(batches):
        for batch in batches:
            words = [list({m[0].lower() for m in other_words(t, s)}) for t, s in zip(batch["text"], batch["spans"])]
            yield {"key": batch["key"], "entities": batch["entities"], "weight": batch["weight"], "words": words}

    return map_rows(texts, "key binary, entities array<long>, weight double, words array<string>", run)


def text_weights(found: DataFrame, shared: DataFrame) -> DataFrame:
    """By text: what it counts for as evidence, and what each of its rows does (``row_weight``)."""
    copies = found.groupBy("key").agg(F.count("*").alias("copies"), F.first("n_chars").alias("n_chars"))
    weighed = copies.join(shared.select("key", "weight"), "key", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    return weighed.withColumn("row_weight", F.col("weight") / F.col("copies"))


def text_counts(texts: DataFrame, terms: DataFrame, weights: DataFrame) -> DataFrame:
    """In how many distinct texts of the corpus each of the ``terms`` occurs."""
    weighed = texts.join(small_side(weights.where("row_weight < 1").select("key", "row_weight")), "key", "left")
    words = weighed.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"), F.coalesce("row_weight", F.lit(1.0)).alias("w"))
    return words.groupBy("term").agg(F.sum("w").alias("n_term")).join(small_side(terms), "term", "left_semi")


def disclosing_terms(texts: DataFrame, found: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs of entity and term with the share of the entity's information that the term reveals.

    By chance a text holds a term as often as all texts do, or more often if it is longer.
    """
    each = shared.select(F.explode("entities").alias("entity"), "weight", "n_chars")
    entities = each.groupBy("entity").agg(
        F.sum("weight").alias("n_entity"), (F.sum(F.col("weight") * F.col("n_chars")) / F.sum("weight")).alias("mean_chars")
    )
    met = words_of(shared).select(F.explode("entities").alias("entity"), "words", "weight").select("entity", F.explode("words").alias("term"), "weight")
    pairs = met.groupBy("entity", "term").agg(F.round(F.sum("weight"), 6).alias("n_both")).where(F.col("n_both") >= LEAST_SUPPORT)
    share = F.least(F.lit(1.0), F.col("n_both") / F.col("n_entity"))
    pairs = stored(pairs.join(entities, "entity").withColumn("share", share).where(F.col("share") >= LEAST_SHARE), "pairs")
    weights = stored(text_weights(found, shared), "text-weights")
    n_texts, n_chars = weights.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("n_chars"))).first()
    counts = text_counts(texts, stored(pairs.select("term").distinct(), "terms"), weights)
    places = F.least(F.lit(n_texts or 0.0), F.lit(n_chars or 0.0) / F.col("mean_chars"))
    by_chance = F.least(F.lit(1.0), F.greatest("n_term", "n_both") / places)
    reveals = F.log2(F.col("share") / by_chance) / F.log2(places / F.col("n_entity"))
    return pairs.join(counts, "term", "left").where(places > F.col("n_entity")).select("entity", "term", reveals.alias("reveals")).where(
        F.col("reveals") >= GENERALISE
    )


def added_spans(shared: DataFrame, terms: DataFrame) -> DataFrame:
    """For each text with disclosing terms: all places where they stand, and how much each reveals."""
    each = shared.select("key", F.explode("entities").alias("entity")).join(terms, "entity")
    own = each.groupBy("key", "term").agg(F.max("reveals").alias("reveals")).groupBy("key").agg(F.collect_list(F.struct("term", "reveals")).alias("terms"))

    def run(batches):
        for batch in batches:
            added = []
            for text, spans, terms in zip(batch["text"], batch["spans"], batch["terms"]):
                reveals = {t["term"]: t["reveals"] for t in terms}
                words = [m for m in other_words(text, spans) if m[0].lower() in reveals]
                added.append([{"start": m.start(), "end": m.end(), "reveals": reveals[m[0].lower()]} for m in words])
            yield {"key": batch["key"], "added": added}

    return map_rows(shared.select("key", "text", "spans").join(own, "key"), f"key binary, added {ADDED}", run)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's protected entities (``spans``) and disclosing terms (``added``)."""
    texts = select_texts(docs, id_col, text_col).withColumn("key", text_key(F.col("text")))
    found = stored(find_entities(texts), "entities")
    shared = stored(texts_in_question(texts, found), "texts-in-question")
    none = F.array().cast(ADDED)
    if shared.isEmpty():
        return found.select("doc_id", "key", "spans", none.alias("added"))
    shared = stored(with_weights(shared), "weighed-texts")
    terms = stored(disclosing_terms(texts, found, shared), "disclosing-terms")
    added = stored(added_spans(shared, terms), "disclosing-spans")
    return found.join(small_side(added), "key", "left").select("doc_id", "key", "spans", F.coalesce("added", none).alias("added"))


def replace_spans(text: str, spans: list[dict], added: list[dict]) -> str:
    """The text with entities and terms replaced; where spans overlap, the first one names the whole."""
    marks = [(s["start"], s["end"], f"<{s['kind']}>") for s in spans]
    marks += [(s["start"], s["end"], "" if s["reveals"] >= REMOVE else "<word>") for s in added]
    out, done = [], 0
    for start, end, mark in sorted(marks):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in its text; a null text stays null."""
    found = find_personal_data(docs, text_col, text_col).where("size(spans) > 0")
    changes = found.groupBy("key").agg(F.first(F.struct("spans", "added")).alias("changes"))
    key = text_key(F.coalesce(docs[text_col], F.lit("")))
    replace = F.udf(lambda text, c: text if c is None or text is None else replace_spans(text, c["spans"], c["added"]), "string", useArrow=True)
    marked = docs.join(changes, key == changes["key"], "left")
    return marked.select(*(replace(docs[c], changes["changes"]).alias(c) if c == text_col else docs[c] for c in docs.columns))
