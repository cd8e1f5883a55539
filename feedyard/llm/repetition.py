"""Quality rules on repetition inside a document, from a suffix array over its words.

Common-prefix intervals of the suffix array are the maximal repeated word
sequences. Their spans are united, and a document is rejected when they cover
too much of it or when one repeat is too long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import map_texts
from feedyard.llm.repeats import covered, longest_repeats

SPACES = b" \t\n\r\x0b\x0c"
INNER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a code point after its first
SYMBOLS = b"#*$%&|<>"

FEATURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, longest_repeat bigint")


def _features(texts: list[bytes], window: int) -> dict:
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts)
    n = int(ends[-1])
    symbols = np.fromiter((hash(w) for ws in words for w in ws), np.int64, n)
    segment = np.repeat(np.arange(len(texts)), counts)
    lengths = longest_repeats(symbols, segment, np.repeat(ends, counts))
    inside = np.r_[0, np.cumsum(covered(lengths, window))]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, segment, lengths)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    return {
        "n_words": counts,
        "word_chars": np.array([len(t.translate(None, SPACES + INNER_BYTES)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": inside[ends] - inside[ends - counts],
        "longest_repeat": longest,
    }


def repetition_features(docs: DataFrame, window: int = 5, keep: dict | None = None) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    Words are runs of characters other than ASCII white space. ``n_repeat_words``
    counts the words in the united spans of all repeats of at least ``window``
    words; ``longest_repeat`` is the longest repeat in words (overlaps count).
    A null or empty text has no words and zeros throughout. Repeated rows each
    get their own result row.
    """
    return map_texts(docs, lambda texts: _features(texts, window), FEATURES, keep)


def with_verdict(features: DataFrame, least_words: int = 10, most_repeated: float = 0.2,
                 longest: int = 100) -> DataFrame:
    """Add ``base_failed`` (too short, or too much of it repeated) and ``kept``.

    A document is kept unless it failed or holds one repeat of over ``longest`` words.
    """
    percent = round(most_repeated * 100)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))
    return features.withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & (F.col("longest_repeat") <= longest))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the repetition rules, with all their columns."""
    rows = repetition_features(docs, keep={"row": F.struct("*")})
    return with_verdict(rows).where("kept").select("row.*")
