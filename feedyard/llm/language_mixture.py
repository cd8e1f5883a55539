"""Language proportions of documents, by expectation-maximisation over their words.

Each language is a table of letter trigram frequencies. A word's likelihood in
a language is the product over its trigrams; a document is a mixture of
languages whose proportions expectation-maximisation estimates. Sets of one
language and more are compared by penalised likelihood, so that a language is
only named when it explains enough of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import blocks, map_texts

CELLS = 1 << 16  # trigram cells of a language
MOST_LANGUAGES = 1000  # labels that a model may have; more are a mistake in the labels
ROUNDS = 8  # expectation-maximisation rounds for each set

PREDICTED = "lang_pred string, score double, languages map<string,double>"


@dataclass
class LanguageModel:
    names: list[str]
    log_likelihood: np.ndarray  # cell by language


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of the trigram around each letter, first letter of each word, text of each word."""
    lowered = [t.decode("utf-8").lower() + "\n" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    c = np.where(letter, codes, 0).astype(np.uint32)
    before, after = np.r_[np.uint32(0), c[:-1]], np.r_[c[1:], np.uint32(0)]
    at = np.flatnonzero(letter)
    mixed = before[at] * np.uint32(0x9E3779B1) + c[at] * np.uint32(0x85EBCA77) + after[at] * np.uint32(0xC2B2AE3D)
    cells = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    starts = np.flatnonzero(before[at] == 0)
    ends = np.cumsum([len(t) for t in lowered])
    return cells, starts, np.searchsorted(ends, at[starts], side="right")


def learn(docs: DataFrame) -> LanguageModel:
    """Trigram frequencies of each language in ``lang``, over all rows with a text and a language."""
    rows = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")) \
        .where("lang is not null and text is not null")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for part, texts in blocks(batches):
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                cells, _, _ = _trigrams([t for t, x in zip(texts, langs) if x == lang])
                counts.setdefault(lang, np.zeros(CELLS, np.int64))
                counts[lang] += np.bincount(cells, minlength=CELLS)
        for lang, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                names=["lang", "cell", "n"])

    # at most CELLS rows for each language reach the driver
    found = rows.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"{len(names)} different languages in the labels; at most {MOST_LANGUAGES} can be learnt")
    counts = np.zeros((CELLS, len(names)))
    place = {n: k for k, n in enumerate(names)}
    counts[table["cell"].to_numpy(), [place[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    return LanguageModel(names, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * CELLS)).astype(np.float32))


def _mixtures(texts: list[bytes], model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Best proportions (text by language, rows of zeros without a letter) and words of each text."""
    n, k = len(texts), len(model.names)
    cells, starts, text_of = _trigrams(texts)
    words = np.bincount(text_of, minlength=n)
    best = np.zeros((n, k), np.float32)
    if not len(starts) or not k:
        return best, words
    fits = np.add.reduceat(model.log_likelihood[cells], starts, axis=0)
    peak = fits.max(axis=1, keepdims=True)
    odds = np.exp(fits - peak)
    there = np.flatnonzero(words)
    first = np.r_[0, np.cumsum(words[there])[:-1]]
    size = words[there][:, None].astype(np.float32)

    def fitted(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = odds * np.repeat(shares, words[there], axis=0)
            joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
            shares = np.add.reduceat(joint, first, axis=0) / size
        likely = np.log(np.maximum((odds * np.repeat(shares, words[there], axis=0)).sum(axis=1), 1e-30))
        return shares, np.add.reduceat(likely, first)

    full, _ = fitted(np.full((len(there), k), 1 / k, np.float32), ROUNDS)
    order = np.argsort(-full, axis=1)
    value = np.full(len(there), -np.inf)
    for members in range(1, k + 1):  # one language more, until no text gains by it
        shares = np.zeros_like(full)
        chosen = order[:, :members]
        np.put_along_axis(shares, chosen, np.maximum(np.take_along_axis(full, chosen, 1), 1e-6), 1)
        shares /= shares.sum(axis=1, keepdims=True)
        shares, likely = fitted(shares, ROUNDS if members > 1 else 0)
        likely = likely - penalty * (members - 1) * np.log(size[:, 0] + 1)
        better = likely > value
        if not better.any():
            break
        value = np.where(better, likely, value)
        best[there[better]] = shares[better]
    return best, words


def predict(docs: DataFrame, model: LanguageModel, keep: dict[str, Column] | None = None,
            penalty: float = 2.0) -> DataFrame:
    """``lang_pred``, its share ``score`` and all ``languages`` with their shares, for every whole text.

    A text that is null or has no letter gets ``und``, score 0 and no languages;
    so does every text when the model has learnt no language. ``penalty`` is
    the log-likelihood per log(words) that a further language has to add.
    """
    def run(texts: list[bytes]) -> dict:
        shares, _ = _mixtures(texts, model, penalty)
        top = shares.argmax(axis=1) if model.names else np.zeros(len(texts), int)
        score = shares.max(axis=1).astype(float) if model.names else np.zeros(len(texts))
        return {
            "lang_pred": pa.array([model.names[t] if s > 0 else "und" for t, s in zip(top, score)], pa.string()),
            "score": np.clip(score, 0.0, 1.0),
            "languages": pa.array([[(model.names[k], float(row[k])) for k in np.flatnonzero(row > 0)]
                                   for row in shares], pa.map_(pa.string(), pa.float64())),
        }

    return map_texts(docs, run, PREDICTED, keep)
