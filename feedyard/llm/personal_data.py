"""Find personal data with a semi-Markov conditional random field over whole spans.

Candidates are short stretches of text around digits and at signs. The model
scores whole segments of such a stretch (how many digits, which separators,
whether a check digit fits, what stands before it) and dynamic programming over
segments of bounded length picks boundaries and types together. Its weights
make the spans of made-up texts most likely, so they do not depend on the
corpus. Plain patterns for four kinds run beside it and always count.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "secret")  # also the order of spans that start together
LONGEST = 12  # pieces in one segment

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9@]")

Span = tuple[int, int, str]  # start, end, kind


def check_digit_fits(digits: str) -> bool:
    """Luhn check of a card number."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        v = int(d) * (1 + k % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, leftmost and without overlap within a kind."""
    spans: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, "email"))
        else:
            done = at + 1
        at = text.find("@", done)
    for m in ADDRESS.finditer(text):
        if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and check_digit_fits(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return spans


# --- the model -------------------------------------------------------------------------------

PIECE = re.compile(r"[^\W_]+|[^\w\s]|_")
ISLAND_GAP = 2  # characters between two pieces of one stretch
CONTEXT = re.compile(r"(?i)(mail|phone|tel|call|fax|card|visa|token|key|secret|password|host|ip)\W*$")
JOINED_BEFORE = re.compile(r"\w[.@-]?$")
JOINED_AFTER = re.compile(r"[.@-]?\w")
NUMBER_BEFORE = re.compile(r"[0-9][\s,;]+$")
NUMBER_AFTER = re.compile(r"[\s,;]+[0-9]")
FEWEST_DIGITS = 4  # in a span without letters: the shortest network address has four
MOST_DIGITS = 19  # in a span without letters: the longest card number


@lru_cache(100_000)
def _shape(text: str) -> tuple[str, ...]:
    """Features of a whole segment by its characters."""
    letters = any(c.isalpha() for c in text)
    groups = re.findall(r"[0-9]+", text)
    digits = "".join(groups)
    n = len(digits)
    size = "0" if not n else "1-6" if n < 7 else "7-9" if n < 10 else "10-13" if n < 14 else "14-19" if n < 20 else "20+"
    marks = "".join(sorted(set(re.sub(r"[\w]", "", text)))) or "none"
    found = ["", f"digits {size} {'with' if letters else 'without'} letters", f"marks {marks}", f"groups {min(len(groups), 6)}"]
    if 14 <= n <= 19 and not letters and set(marks.replace("none", "")) <= {" ", "-"}:
        found.append(f"check digit {check_digit_fits(digits)}")
        if len({len(g) for g in groups}) == 1:
            found.append(f"equal groups, check digit {check_digit_fits(digits)}")
    if marks == "." and re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
        found.append(f"four numbers {all(int(g) < 256 for g in groups)}")
    if "@" in marks and re.fullmatch(r"[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append("address with domain")
    if 8 <= n <= 12 and re.fullmatch(r"\+?(1[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}", text):
        found.append("dialled groups")
    if text.startswith("+"):
        found.append("starts with plus")
    if letters and n and re.fullmatch(r"[0-9a-fA-F]{32,}|[A-Za-z0-9]{32,}", text):
        found.append("long code")
    return tuple(found)


def _left(text: str, start: int) -> tuple[str, str]:
    """Features of what stands before a segment."""
    word = CONTEXT.search(text, max(0, start - 12), start)
    beside = "cut" if JOINED_BEFORE.search(text, max(0, start - 2), start) else "number" if NUMBER_BEFORE.search(text, max(0, start - 3), start) else "free"
    return f"after {word[1].lower()}" if word else "after other", f"left {beside}"


def _right(text: str, end: int) -> str:
    """Feature of what stands behind a segment."""
    return "right " + ("cut" if JOINED_AFTER.match(text, end, end + 2) else "number" if NUMBER_AFTER.match(text, end, end + 3) else "free")


def candidates(text: str, pieces: list[tuple[int, int]]) -> Iterator[list[tuple[int, tuple[str, ...]]]]:
    """For each piece, the segments that end with it: first piece and features."""
    left, digits, letters = [], [0], [0]
    for a, b in pieces:
        left.append(_left(text, a))
        n = sum("0" <= c <= "9" for c in text[a:b])
        digits.append(digits[-1] + n)
        letters.append(letters[-1] + (text[a] == "@" or text[a].isalnum() and n < b - a))
    for last, (_, b) in enumerate(pieces):
        right, found = _right(text, b), []
        for k in range(max(0, last + 1 - LONGEST), last + 1):
            n, worded = digits[last + 1] - digits[k], letters[last + 1] > letters[k]
            if worded or FEWEST_DIGITS <= n <= MOST_DIGITS:
                found.append((k, (*_shape(text[pieces[k][0]:b]), *left[k], right)))
        yield found


class SpanModel:
    """One weight for each feature and kind, and the search for the best segmentation."""

    def __init__(self, weights: dict[str, list[float]]):
        self.weights = weights
        self.tops: dict[tuple[str, ...], tuple[float, str]] = {}

    def top(self, features: tuple[str, ...]) -> tuple[float, str]:
        """Score and name of the kind that suits a segment best."""
        if features not in self.tops:
            if len(self.tops) > 100_000:
                self.tops.clear()
            known = [self.weights[f] for f in features if f in self.weights]
            self.tops[features] = max((sum(w[k] for w in known), kind) for k, kind in enumerate(KINDS))
        return self.tops[features]

    def best(self, text: str, pieces: list[tuple[int, int]]) -> list[Span]:
        """The most likely segmentation; a piece outside all spans scores 0."""
        value, back = [0.0], [None]
        for last, segments in enumerate(candidates(text, pieces)):
            most, how = value[last], None
            for first, features in segments:
                score, kind = self.top(features)
                if value[first] + score > most:
                    most, how = value[first] + score, (first, (pieces[first][0], pieces[last][1], kind))
            value.append(most)
            back.append(how)
        spans, end = [], len(pieces)
        while end:
            if back[end]:
                end, span = back[end]
                spans.append(span)
            else:
                end -= 1
        return spans[::-1]


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Pieces around digits and at signs, grouped into stretches that can hold a span."""
    out, last = [], -1
    for m in re.finditer(r"[^\s|]*[0-9@][^\s|]*", text):
        pieces = [(p.start(), p.end()) for p in PIECE.finditer(text, m.start(), m.end())]
        if out and m.start() - last <= ISLAND_GAP:
            out[-1] += pieces
        elif pieces:
            out.append(pieces)
        last = m.end()
    return out


def made_up_text(rng: random.Random) -> tuple[str, list[Span]]:
    """One made-up text with its spans, for training and for measuring a model."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 8)))
    card = d(15)
    card += next(c for c in "0123456789" if check_digit_fits(card + c))

    def table() -> str:
        """Plain numbers in a row, of like or unlike length."""
        size, gap = rng.randint(1, 6), rng.choice([" ", " ", ", ", "  "])
        same = rng.random() < 0.5
        return gap.join(d(size if same else rng.randint(1, size)) for _ in range(rng.randint(3, 16)))

    makers = {
        "email": lambda: f"{word()}{rng.choice(['.', '_', ''])}{rng.choice([word(), d(2)])}@{word()}{rng.choice(['', d(1)])}.{rng.choice(['com', 'org', 'example.com'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: rng.choice([card, " ".join(card[k:k + 4] for k in (0, 4, 8, 12)), "-".join(card[k:k + 4] for k in (0, 4, 8, 12))]),
        "phone": lambda: rng.choice([f"+1 ({d(3)}) {d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(3)} {d(4)}"]),
        "secret": lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 64]))),
        "": lambda: rng.choice([d(rng.randint(1, 9)), f"{d(1)}.{d(1)}", f"{d(4)}-{d(2)}-{d(2)}", f"{d(2)}:{d(2)}", f"{d(1)}.{d(1)}.{d(1)}", f"{d(rng.randint(1, 3))},{d(3)}", card[:-1] + str((int(card[-1]) + 3) % 10), f"{word()}{d(2)}", f"@{word()}", f"{d(3)}.{d(3)}.9{d(2)}.{d(3)}", d(24), f"{d(3)}-{d(4)}", f"{d(4)} {d(4)}"]),
        "table": table,
    }
    text, spans = word(), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*makers, ""])
        text += rng.choice([" ", ", ", " at ", f" {d(rng.randint(1, 3))} ", f" {rng.choice(['token', 'key', 'phone', 'mail', 'card'])} = \"" if kind == "secret" else " "])
        made = makers[kind]()
        if kind in KINDS:
            spans.append((len(text), len(text) + len(made), kind))
        text += made + rng.choice(["", ".", ",", "!!", "###", ""]) + " " + word()
    return text, spans


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of the last axis."""
    most = x.max(axis=-1)
    return most + np.log(np.exp(x - most[..., None]).sum(axis=-1))


def segment_chances(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every segment, and the log of the summed weight of all segmentations.

    ``scores[i, e, j]`` belongs to the segment of stretch i from piece
    ``e + 1 - LONGEST + j`` to piece e. Sums over all segmentations run from
    the left up to each piece, and from the right down to it.
    """
    some, pieces, _ = scores.shape
    ahead = np.full((some, LONGEST + pieces), -1e9)  # column LONGEST - 1 + p: the first p pieces are done
    behind = ahead.copy()
    ahead[:, LONGEST - 1] = behind[:, -1] = 0.0
    for e in range(pieces):
        done = ahead[:, e:e + LONGEST]
        ahead[:, e + LONGEST] = np.logaddexp(done[:, -1], _log_sum(done + scores[:, e]))
    for e in reversed(range(pieces)):
        rest = behind[:, e + LONGEST, None]
        behind[:, e:e + LONGEST] = np.logaddexp(behind[:, e:e + LONGEST], rest + scores[:, e])
        behind[:, e + LONGEST - 1] = np.logaddexp(behind[:, e + LONGEST - 1], rest[:, 0])
    whole = ahead[:, -1]
    starts = np.lib.stride_tricks.sliding_window_view(ahead, LONGEST, axis=1)[:, :pieces]
    return np.exp(starts + scores + behind[:, LONGEST:, None] - whole[:, None, None]), whole


@lru_cache(1)
def trained_model(examples: int = 2500, passes: int = 30, seed: int = 7) -> SpanModel:
    """The weights under which the spans of made-up texts are most likely; takes seconds, once a process.

    Each step compares how often features occur in the wanted spans with how
    often the model expects them, over all segmentations.
    """
    rng = random.Random(seed)
    sets: dict[tuple[str, ...], int] = {}
    rows, wanted = [], []
    for text, spans in (made_up_text(rng) for _ in range(examples)):
        kinds = {(a, b): KINDS.index(kind) for a, b, kind in spans}
        for pieces in stretches(text):
            row, right = [], []
            for last, segments in enumerate(candidates(text, pieces)):
                for first, features in segments:
                    number = sets.setdefault(features, len(sets))
                    row.append((last, first - last - 1 + LONGEST, number))
                    if (kind := kinds.get((pieces[first][0], pieces[last][1]))) is not None:
                        right.append((number, kind))
            if row:
                rows.append(row)
                wanted.append(right)
    names = {f: k for k, f in enumerate(dict.fromkeys(f for s in sets for f in s))}
    has = np.zeros((len(sets), len(names)))
    for s, number in sets.items():
        has[number, [names[f] for f in s]] = 1.0
    of_segment = np.full((len(rows), 1 + max(r[-1][0] for r in rows), LONGEST), len(sets))  # the last number: no segment
    for i, row in enumerate(rows):
        last, back, number = np.array(row).T
        of_segment[i, last, back] = number

    weights = np.zeros((len(names), len(KINDS)))
    mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(passes):
        for part in np.array_split(np.random.default_rng(step).permutation(len(rows)), max(1, len(rows) // 250)):
            step += 1
            scores = has @ weights
            total = _log_sum(scores)
            chances, _ = segment_chances(np.append(total, -1e9)[of_segment[part]])
            expected = np.bincount(of_segment[part].ravel(), chances.ravel(), len(sets) + 1)[:-1, None] * np.exp(scores - total[:, None])
            for i in part:
                for number, kind in wanted[i]:
                    expected[number, kind] -= 1
            slope = has.T @ expected / len(part) + 1e-4 * weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return SpanModel({f: weights[k].tolist() for f, k in names.items()})


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: the model's are added where they overlap none of them."""
    if not DIGIT.search(text):
        return [], []
    rank = {k: n for n, k in enumerate(KINDS)}
    order = lambda s: (s[0], rank[s[2]], s[1])
    base = sorted(pattern_spans(text), key=order)
    taken = sorted((a, b) for a, b, _ in base)
    merged, added, k, reach = list(base), [], 0, -1
    for pieces in stretches(text):
        added += model.best(text, pieces)
    for a, b, kind in sorted(added):
        while k < len(taken) and taken[k][0] < b:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= a:
            merged.append((a, b, kind))
    return base, sorted(merged, key=order)


SPANS = "array<struct<start:int,end:int,kind:string>>"


def personal_data(docs: DataFrame, keep: dict | None = None) -> DataFrame:
    """``base`` and ``spans`` of every whole text: start, end (exclusive, in code points) and kind.

    ``base`` holds the plain patterns' spans, ``spans`` those and the model's.
    Null and empty texts have none. Repeated rows each get their own result.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    model = trained_model()  # a few hundred weights, sent with the tasks

    def run(texts: list[bytes]) -> dict:
        rows = [find_spans(t.decode("utf-8"), model) for t in texts]
        as_rows = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        return {"base": pa.array([as_rows(b) for b, _ in rows], kind),
                "spans": pa.array([as_rows(s) for _, s in rows], kind)}

    return map_texts(docs, run, f"base {SPANS}, spans {SPANS}", keep)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the first one's kind."""
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; all rows and columns stay.

    Overlapping spans become one mask, named for the first. A null text stays
    null. Where a column ``n_chars`` exists, it follows the new text.
    """
    model = trained_model()

    def run(texts: list[bytes]) -> dict:
        whole = [t.decode("utf-8") for t in texts]
        return {"masked": pa.array([masked(t, find_spans(t, model)[1]) for t in whole], pa.string())}

    found = map_texts(docs, run, "masked string", {"row": F.struct("*")})
    text = F.when(F.col("row")["text"].isNotNull(), F.col("masked"))
    out = {"text": text}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select(*[out.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
