"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from tickvol.session import new_work_dir

#: Bits that mark the keys of a large table, see :func:`join_some`.
MARKS = 2**24
#: ASCII white space; everything else belongs to a word.
BLANK = "\\x20\\x09-\\x0D"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def select_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )


def parts_of(batch: pa.RecordBatch, size: int | None) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes and at least one row, or whole."""
    if size is None or batch.nbytes <= size:
        yield batch
        return
    rows = max(1, batch.num_rows * size // batch.nbytes)
    for begin in range(0, batch.num_rows, rows):
        yield batch.slice(begin, rows)


def map_rows(df: DataFrame, schema: str, function: Callable[[Iterator[dict]], Iterator[dict]], size: int | None = None) -> DataFrame:
    """Map column batches in Arrow: ``function`` turns dicts of column lists into dicts of column arrays.

    With ``size``, only about so many bytes of a batch are made Python objects at once.
    """
    spark_schema = _parse_datatype_string(schema)
    assert isinstance(spark_schema, StructType)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(part.to_pydict() for b in batches for part in parts_of(b, size)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], f.type) if not isinstance(out[f.name], pa.Array) else out[f.name] for f in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, spark_schema)


def portions(texts: list[str], chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about so many characters, to bound what is held at once."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    yield begin, len(texts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps never recompute it."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 128-bit key of a text's content: equal texts share it."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))


def span_list(spans: Column | str) -> Column:
    """Spans of (kind, start, end) as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_side(df: DataFrame, rows: int = 200_000, size: int = 64_000_000) -> DataFrame:
    """A stored table marked for broadcast if it is small in rows and in bytes, written as JSON; larger ones are left to Spark."""
    if df.count() > rows:
        return df
    held = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if held <= size else df


def by_partner(rows: DataFrame, table: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a partner in a large table, and those that have none.

    Each key of the table sets one of ``MARKS`` bits, and only these are broadcast.
    """
    place = f"pmod(xxhash64({key}), {MARKS}L)"
    word, bit = F.expr(f"shiftright({place}, 6)").alias("_word"), f"CAST({place} % 64 AS INT)"
    marks = stored(table.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")), "marks")
    marked = rows.select("*", word).join(F.broadcast(marks), "_word", "left")
    has_mark = F.expr(f"coalesce(getbit(_bits, {bit}) = 1, false)")
    return marked.where(has_mark).drop("_word", "_bits"), marked.where(~has_mark).drop("_word", "_bits")


def join_some(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined (inner or left) to a stored table in which few of them have a partner.

    A small table is broadcast. To meet a larger one, only rows that may have a partner are moved.
    """
    small = small_side(table)
    if small is not table:
        return rows.join(small, key, how)
    likely, alone = by_partner(rows, table, key)
    found = likely.join(table, key, how)
    return found if how == "inner" else found.unionByName(alone, allowMissingColumns=True)
