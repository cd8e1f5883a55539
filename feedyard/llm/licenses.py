"""Find licence notices and identifier tags in texts and evaluate licence expressions.

One Aho-Corasick pass over the words of a text finds licence names, notice
phrases and identifier tags. The expression after a tag ("MIT OR (GPL-2.0-only
WITH Classpath-exception-2.0)") is turned into postfix order by a
shunting-yard parser and evaluated against the licences that a user accepts.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from feedyard.llm.batches import map_texts

# Licence names that count wherever their words stand next to each other.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further names; the longest one at a place counts.
MORE_NAMES = {
    "affero general public license": "agpl", "lesser general public license": "lgpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd",
    "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0",
}
# Phrases that grant or withhold rights and so make a name next to them a notice.
NOTICES = ("licensed under", "released under", "distributed under", "available under", "under the terms of")
TAG = "spdx license identifier"
# Licence families whose users may copy and train on the text, as a default policy.
ACCEPTED = frozenset({"mit", "apache", "bsd", "cc-by", "cc0", "isc", "zlib"})

FAMILY = re.compile(r"(mit|apache|agpl|lgpl|gpl|mpl|epl|bsd|isc|zlib|cc0|cc-by(?:-nc|-nd|-sa)*)(?=$|[-+])")
EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\n]*)", re.I)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
STRENGTH = {"and": 2, "or": 1, "with": 3}

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))

FOUND = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
         "labels string, permitted boolean, score double")


def family(identifier: str) -> str:
    """The family of a licence identifier: "GPL-3.0-only" is "gpl"; an unknown one stays itself."""
    name = identifier.lower()
    known = FAMILY.match(name)
    return known[1] if known else name


def postfix(expression: str) -> list[str] | None:
    """Licence expression in postfix order (shunting-yard); None when it is malformed.

    Reading stops before the first token that cannot continue the expression,
    such as the end of a comment or prose after it.
    """
    out: list[str] = []
    operators: list[str] = []
    operand_next = True
    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in STRENGTH:
                return None
            else:
                out.append(token)
                operand_next = False
        elif word == ")":
            while operators and operators[-1] != "(":
                out.append(operators.pop())
            if not operators:
                break
            operators.pop()
        elif word in STRENGTH:
            while operators and operators[-1] != "(" and STRENGTH[operators[-1]] >= STRENGTH[word]:
                out.append(operators.pop())
            operators.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in operators:
        return None
    return out + operators[::-1]


def evaluate(expression: str, accepted: frozenset[str] = ACCEPTED) -> tuple[bool, set[str]] | None:
    """Whether the expression can be met with accepted licences, and the families it names.

    "or" needs one side, "and" both; an exception after "with" only adds
    rights, so the licence before it decides.
    """
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[bool, set[str]]] = []
    for token in order:
        word = token.lower()
        if word in STRENGTH:
            (right, more), (left, names) = stack.pop(), stack.pop()
            stack.append((left, names) if word == "with" else
                         ((left or right) if word == "or" else (left and right), names | more))
        else:
            name = family(token)
            stack.append((name in accepted, {name}))
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*NAMES, *MORE_NAMES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: bytes, automaton: ahocorasick.Automaton, accepted: frozenset[str]) -> tuple:
    words = text.translate(WORD_BYTES).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
    if not hits:
        return len(words), 0, None, None, "", "", None, 0.0
    base = [(at, NAMES[p]) for at, p in hits if p in NAMES]
    starts = [line.count(" ", 0, at + 1) - 1 for at, _ in (min(base), max(base))] if base else [None, None]
    labels = {label for _, label in base}
    longest = {at: p for at, p in sorted(hits, key=lambda h: len(h[1])) if p in MORE_NAMES}
    more = {MORE_NAMES[p] for p in longest.values()}
    permitted = [name in accepted for name in labels | more]
    score = 0.0
    if labels or more:
        score = 0.9 if any(p in NOTICES for _, p in hits) else 0.6
    if any(p == TAG for _, p in hits):
        for expression in EXPRESSION.findall(text.decode("utf-8", "replace")):
            if value := evaluate(expression, accepted):
                permitted.append(value[0])
                more |= value[1]
                score = 1.0
    return (len(words), len(base), *starts, ",".join(sorted(labels)), ",".join(sorted(labels | more)),
            all(permitted) if permitted else None, score)


def scan_licenses(docs: DataFrame, accepted: frozenset[str] = ACCEPTED) -> DataFrame:
    """Licence findings of every whole text, one row for each input row.

    ``n_base`` counts the places of the names in ``NAMES``, ``first_word`` and
    ``last_word`` are their smallest and largest word positions (null without
    one), and ``base_labels`` their labels. ``labels`` adds further names and
    the licences of identifier tags. ``permitted`` is true when every finding
    can be met with ``accepted`` licences, null without a finding. ``score`` is
    the strength of the evidence: 1 for a parsed tag, 0.9 for a name with a
    notice phrase, 0.6 for a name alone, else 0. A null text counts as empty.
    """
    def run(texts: list[bytes]) -> dict:
        automaton = _automaton()
        rows = [_scan(t, automaton, accepted) for t in texts]
        names = [field.split()[0] for field in FOUND.split(", ")]
        return dict(zip(names, map(_column, zip(*rows), names)))

    return map_texts(docs, run, FOUND)


def _column(values: tuple, name: str):
    import pyarrow as pa
    kind = {"permitted": pa.bool_(), "score": pa.float64()}.get(name)
    return pa.array(values, kind or (pa.string() if "labels" in name else pa.int64()))
