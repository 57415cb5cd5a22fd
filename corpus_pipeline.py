"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data_dir). ``run`` writes every stage's
result to the shared folder and reads it back for the next one, so a lost executor
repeats one stage at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.llm import disclosure, packing, repeats, simhash, toxicity
from tickvol.llm.jobs import TOXIC_FROM
from tickvol.llm.rows import documents, stored, tokenizer_file

#: Nearly all passages of more than 50 words are longer, in each language of the corpus.
REPEATED_BYTES = 230


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model of the dataset's labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


def strip_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of ``REPEATED_BYTES`` and more that occur more than once."""
    return _measured(repeats.strip_repeats(docs, length=REPEATED_BYTES))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and the terms that disclose it."""
    return _measured(disclosure.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens: one row per piece, with its ids and place."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), size=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", strip_repeats),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the dataset's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
