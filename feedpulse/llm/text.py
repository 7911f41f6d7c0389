"""Helpers shared by the operators that read whole texts inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Texts are handled in runs of about this many characters, so a batch of long texts stays small in memory.
CHARS_AT_ONCE = 2_000_000

#: A sentence ends after stops, question or exclamation marks before white space, and at each line's end.
SENTENCE = re.compile(r"\S[^.!?\n]*(?:[.!?]+[^\s.!?][^.!?\n]*)*[.!?]*")

#: Keys of documents up to this number are broadcast (about 30 MB); more go through a shuffled join.
BROADCAST_KEYS = 500_000


class Memo(dict):
    """Results of ``compute`` by argument, kept by a worker process; emptied when full."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def text_runs(texts: Iterable[str | None], most: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Split a batch into runs of about ``most`` characters; a null text becomes an empty one."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_function(schema: str, start: Callable[[], Callable[[list[str]], list[tuple]]]) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``schema``.

    ``start`` runs once in each task and returns the function that maps a
    list of texts to one tuple per text, in the order of the schema's fields.
    """
    kind = StructType.fromDDL(schema)
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in kind.fields]

    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = start()
        for batch in batches:
            found = [row for run in text_runs(value.as_py() for value in batch) for row in score(run)]
            columns = list(zip(*found)) if found else [[] for _ in fields]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields)

    rows.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(rows, returnType=kind)


def sample_by_id(docs: DataFrame, most: int, purpose: str) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``doc_id`` and ``purpose``; all rows if there are fewer."""
    steps = 1_000_000
    share = min(steps, -(-most * steps // max(1, docs.count())))
    return docs.where(F.pmod(F.xxhash64(F.lit(purpose), F.col("doc_id").cast("string")), F.lit(steps)) < share)


def row_key() -> Column:
    """What tells documents apart: the id, rows without one last, and a hash of the text for ids that repeat."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` semi- or anti-joined with ``keys``, a stored table with a :func:`row_key` as its only column.

    Few enough keys are broadcast, which leaves the texts where they are;
    more are joined by a shuffle.
    """
    keys = keys.toDF("matched_row_key")
    few = keys.count() <= BROADCAST_KEYS
    return docs.join(F.broadcast(keys) if few else keys, row_key() == keys["matched_row_key"], how)
