"""The text operators applied to a dataset folder's ``documents`` with production settings.

Each job takes ``(spark, data_dir)`` and returns one row per document (or per packed
piece) with digests of the operator's output, so two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm import (
    bpe, codes, credentials, disclosure, divergence, language, leakage, packing, quality, repeats, simhash, syncmers, toxicity,
)
from tickvol.llm.rows import documents, span_list, stored, tokenizer_file


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, each document ending with token 2."""
    return packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"), size=1024, end_id=2, with_ids=False)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode the ids again."""
    coded = bpe.encode(documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, and the terms that disclose it."""
    found = disclosure.find_personal_data(documents(spark, data_dir))
    terms = F.transform("added", lambda s: F.struct(F.lit(disclosure.TERM).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(
        "doc_id", *map(_span_count, disclosure.KINDS),
        F.sha2(span_list("spans").cast("binary"), 256).alias("base_sha256"), span_list(F.concat("spans", terms)).alias("spans"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, known patterns first and random strings beside them."""
    found = credentials.find_secrets(documents(spark, data_dir))
    by_start = F.array_sort(F.concat("spans", "added"), lambda a, b: a["start"] - b["start"])
    return found.select(
        "doc_id", *map(_span_count, credentials.KINDS),
        F.sha2(span_list("spans").cast("binary"), 256).alias("base_sha256"), span_list(by_start).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash over four-word shingles differs in at most four bits."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the ids is held out of the training labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(_fold(3) != 1)))
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the training texts."""
    docs = documents(spark, data_dir)
    found = language.identify(docs, language.fit(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document against the corpus's own languages."""
    return quality.judge(documents(spark, data_dir))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints react when a text's second half is replaced by the start of the next document."""

    def compare(rows):
        out, known, held = defaultdict(list), ("", []), 0
        for doc_id, text, following in rows:
            own = known[1] if known[0] == text else syncmers.anchors(text.encode())
            known = following, syncmers.anchors(following.encode())
            edited = (text[: len(text) - len(text) // 2] + following[: len(text) // 2]).encode()
            changed = syncmers.anchors(edited)
            row = {
                "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
                "fingerprint": syncmers.as_text(own), "edited_fingerprint": syncmers.as_text(changed),
                "near_edited": syncmers.likeness(own, changed), "near_next": syncmers.likeness(own, known[1]),
            }
            for name, value in row.items():
                out[name].append(value)
            held += len(row["fingerprint"]) + len(row["edited_fingerprint"])
            if len(out["doc_id"]) == 1000 or held > 8_000_000:
                yield out
                out, held = defaultdict(list), 0
        if out:
            yield out

    docs = documents(spark, data_dir)
    return syncmers.with_next(
        docs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double", compare,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that occurs more than once in the corpus."""
    found = repeats.remove_repeats(documents(spark, data_dir), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to 16 codebook indexes, with the error of each and of its label's vectors together."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    books = codes.fit(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = stored(codes.encode(vectors, books, keep=["vec_id", "label"]), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item, and the items they come from."""
    found = leakage.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each language's sources differs, and the terms that set a source apart."""
    return divergence.audit(documents(spark, data_dir), least_docs=10, top=10)
