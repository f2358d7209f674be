"""Counting a text's tokens without building them.

Most pre-tokens (a word with the space before it, a number, a run of marks)
are vocabulary entries that encode to themselves.  Which ones do is worked out
once, by encoding the vocabulary alone; they then count as one token each, and
only the other pre-tokens, each different one once per batch, are merged by
the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A character outside the ranges that Unicode has long classed as letter,
#: number, space or other.  A text with one is left to the tokenizer, whose
#: Unicode version may differ from that of the split pattern here.
OTHER_CHARACTER = (r"[^\x00-\u0557\u0590-\u088E\u0900-\u0C5B\u0D00-\u208E\u20A0-\uA7CD\uAC00-\uFFFF"
                r"\U0001F000-\U0001FAFF\U00020000-\U0002B700]")
#: Pre-tokens whose counts one worker remembers between batches.
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings that, as a pre-token, encode to one token."""
    from tokenizers import Tokenizer

    letters, split = byte_letters(), regex.compile(PRE_TOKEN)
    strings = []
    for entry in json.loads(tokenizer_json)["model"]["vocab"]:
        try:
            text = bytes(letters[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):  # a special token, or part of a character
            continue
        if split.fullmatch(text):
            strings.append(text)
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e) == 1)


class Counter(dict):
    """Tokens of each pre-token; those not known yet are merged when first met."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer, self.whole = Tokenizer.from_str(tokenizer_json), whole
        self.split = regex.compile(PRE_TOKEN).findall
        special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.other = re.compile(OTHER_CHARACTER).search
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.whole, 1))

    def __missing__(self, pre_token: str) -> int:
        count = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string in it counts as that one token."""
        if not text:
            return 0
        if self.other(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if len(self) > REMEMBERED + len(self.whole):
            self.forget()
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.split(part))) for part in parts)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every text's bytes and tokens: doc_id, n_bytes, n_tokens.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the tokenizers
    library's JSON format; it is read here and sent to the tasks.  Counts are
    those of the library without added special tokens.  Null and empty texts
    have none; repeated rows are counted alike; further columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = Counter(*sent.value).count
        for batch in texts:
            yield pd.Series([count(t) for t in batch], dtype="int64")

    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       tokens("text").alias("n_tokens"))
