"""Exact byte-pair encoding and decoding of whole texts, also with very long unsplit runs.

White space always ends a token, so texts are encoded word by word and a worker
keeps the encodings of words it has met. A word can still be a run of any
length that the tokenizer cannot split. Such a run is cut into a tree: leaves
are encoded on their own in one parallel batch, then neighbours are joined. A
window around each join is encoded again and grows until it shares a token with
both sides. Whether two tokens may stand next to each other does not depend on
the rest of the run, so parts that meet in shared tokens form the exact encoding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedyard.llm.batches import map_texts

LEAF = 2048  # characters of a run that are encoded as one piece
CACHED_WORDS = 1_000_000  # words whose encoding a worker keeps before it starts anew: about 200 MB
JOINED_WORDS = 1000  # words that one call encodes

ENCODED = "n_tokens bigint, ids binary, decoded string"

Token = tuple[int, int, int]  # start and end in the run, id


class Encoder:
    """Encodes words as the tokenizer does, long runs by joining a tree of pieces."""

    def __init__(self, definition: str, leaf: int = LEAF):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bare = Tokenizer(self.tokenizer.model)  # merge rules only
        self.leaf = leaf
        self.known: dict[bytes, bytes] = {}
        self.names = {i: t.encode() for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}

    def _pieces(self, run: str, spans: list[tuple[int, int]]) -> list[list[Token]]:
        # many pieces are worth threads; for a few, starting threads costs more than it saves
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if len(spans) > 8 else "false"
        encoded = self.bare.encode_batch([run[a:b] for a, b in spans], add_special_tokens=False)
        out = []
        for (a, b), e in zip(spans, encoded):
            ends = np.cumsum([len(t) for t in e.tokens]) + a
            ends[-1] = b  # the last token also carries the end-of-word mark
            ends = ends.tolist()
            out.append(list(zip([a, *ends[:-1]], ends, e.ids)))
        return out

    def encode_run(self, run: str) -> list[int]:
        """Ids of one unsplit run, equal to encoding it in one piece."""
        spans = [(a, min(a + self.leaf, len(run))) for a in range(0, len(run), self.leaf)]
        parts = self._pieces(run, spans) if run else []
        while len(parts) > 1:
            pairs = [self._join(run, *parts[k:k + 2]) for k in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(parts) - len(parts) % 2:]
        return [i for _, _, i in parts[0]] if parts else []

    def _join(self, run: str, left: list[Token], right: list[Token]) -> list[Token]:
        begin, middle, end, reach = left[0][0], right[0][0], right[-1][1], 32
        while True:
            a, b = max(begin, middle - reach), min(end, middle + reach)
            window = self._pieces(run, [(a, b)])[0]
            # a window of so many characters meets at most as many tokens on either side
            skipped = max(0, len(left) - reach)
            in_left = {t: skipped + k for k, t in enumerate(left[skipped:])}
            in_right = {t: k for k, t in enumerate(right[:reach])}
            first = next((k for k, t in enumerate(window) if t in in_left), None) if a > begin else -1
            last = next((k for k in range(len(window) - 1, -1, -1) if window[k] in in_right), None) \
                if b < end else len(window)
            if first is not None and last is not None and first <= last:
                head = left[:in_left[window[first]]] if a > begin else []
                tail = right[in_right[window[last]] + 1:] if b < end else []
                return head + window[max(first, 0):last + 1] + tail
            reach *= 2

    def _long_word(self, word: str) -> list[int]:
        ids: list[int] = []
        while word:
            at, name = min(((word.find(s), s) for s in self.special if s in word), default=(len(word), ""))
            plain, word = word[:at], word[at + len(name):]
            clean = self.tokenizer.normalizer.normalize_str(plain) if self.tokenizer.normalizer else plain
            for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean):
                ids += self.encode_run(run)
            if name:
                ids.append(self.special[name])
        return ids

    def _words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word. A special token between words lets one call encode them all."""
        for mark, code in self.special.items():
            joined = self.tokenizer.encode_batch_fast([mark.join([w.decode("utf-8") for w in words])], add_special_tokens=False)
            ids = np.array(joined[0].ids, "<u4")
            ends = np.flatnonzero(ids == code)
            if len(ends) == len(words) - 1:  # else a word holds the mark itself
                data = ids.tobytes()
                return [data[4 * a:4 * b] for a, b in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])]
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """For each text its ids as little-endian 32-bit integers and its tokens joined by spaces."""
        known, split = self.known, [t.split() for t in texts]
        met = set().union(*split)
        missing = list(met.difference(known))
        if len(known) + len(missing) > CACHED_WORDS and known:
            known.clear()
            missing = list(met)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        short = [w for w in missing if len(w) <= self.leaf]
        for k in range(0, len(short), JOINED_WORDS):
            some = short[k:k + JOINED_WORDS]
            known.update(zip(some, self._words(some)))
        for w in missing:
            if len(w) > self.leaf:
                known[w] = np.array(self._long_word(w.decode("utf-8")), "<u4").tobytes()
        out = []
        for words in split:
            ids = b"".join(map(known.__getitem__, words))
            out.append((ids, b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))))
        return out


_encoders: dict[str, Encoder] = {}


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every whole text, one row for each input row.

    ``tokenizer_path`` is a tokenizer file on the machine that starts the job;
    its content, bounded by the vocabulary, travels with the tasks. The
    tokenizer must end tokens at white space, drop it, and have no decoder, so
    that decoding joins tokens with spaces. ``ids`` are little-endian 32-bit
    integers. A null or empty text has no tokens and an empty decoded text.
    """
    with open(os.path.expandvars(tokenizer_path), encoding="utf-8") as file:
        definition = file.read()

    def run(texts: list[bytes]) -> dict:
        if definition not in _encoders:
            _encoders.clear()
            _encoders[definition] = Encoder(definition)
        rows = _encoders[definition].encode(texts)
        return {"n_tokens": np.array([len(ids) // 4 for ids, _ in rows], np.int64),
                "ids": pa.array([ids for ids, _ in rows], pa.binary()),
                "decoded": pa.array([text for _, text in rows], pa.binary()).cast(pa.string())}

    return map_texts(docs, run, ENCODED)
