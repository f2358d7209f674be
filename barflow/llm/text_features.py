"""Words and training samples for the text classifiers."""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case, repeats included; null has none."""
    return WORD.findall((text or "").lower())


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of doc_id so that reruns agree."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def described_texts(docs: DataFrame, chosen: DataFrame, describe: Callable, kind: str,
                    inputs: Column) -> pd.DataFrame:
    """The chosen texts, described where they lie, for training on the driver.

    ``chosen`` is a bounded sample: doc_id, label.  ``describe`` turns a batch
    of ``inputs`` into values of type ``kind``.  Returns label, described.
    """
    found = docs.select("doc_id", inputs.alias("inputs")).join(F.broadcast(chosen), "doc_id")
    collected = found.select("doc_id", "label", F.pandas_udf(describe, kind)("inputs").alias("described")).toPandas()
    return collected.sort_values("doc_id", kind="stable", ignore_index=True)[["label", "described"]]
