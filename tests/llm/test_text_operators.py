"""Operators that look at one text at a time, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedyard.llm import language_mixture, licenses, personal_data, repetition, unsplit_bpe

SCHEMA = "doc_id long, text string, DOC string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and long texts beside a column with a similar name."""
    rows = [(1, None, "x"), (2, "", None), (3, "a b " * 5000, "x"), (3, "a b " * 5000, "x"), (None, "one two", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeats_equal_brute_force():
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 50))).encode() for _ in range(200)]
    found = repetition._features(texts, 5)
    for k, words in enumerate(t.split() for t in texts):
        places: dict = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i:i + 5]), []).append(i)
        covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        assert found["n_repeat_words"][k] == len(covered)


def test_encoding_equals_the_library_also_for_joined_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, joined = Tokenizer.from_str(definition), unsplit_bpe.Encoder(definition, leaf=32)
    rng = random.Random(2)
    texts = ["".join(rng.choice(rng.choice(["ab", "thenori ", "éèñ'", "日本1 "])) for _ in range(rng.randint(0, 600))) for _ in range(300)]
    for text, (ids, decoded) in zip(texts, joined.encode([t.encode() for t in texts])):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded.decode() == plain.decode(want, skip_special_tokens=False)


def test_pattern_spans_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@+- (2b.1") for _ in range(rng.randint(1, 40)))
        want = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
                 if all(int(p) < 256 for p in m[0].split("."))]
        assert sorted(s for s in personal_data.pattern_spans(text) if s[2] in ("email", "ip")) == sorted(want)


def test_model_finds_what_the_patterns_miss():
    text = "call (545) 555-9193 or write to jo@example.com"
    base, spans = personal_data.find_spans(text, personal_data.trained_model())
    assert [k for _, _, k in base] == ["email"]
    assert [text[a:b] for a, b, k in spans if k == "phone"] == ["(545) 555-9193"]


def test_segment_chances_equal_all_segmentations():
    rng, pieces, longest = np.random.default_rng(5), 5, personal_data.LONGEST
    scores = np.full((1, pieces, longest), -1e9)
    for last in range(pieces):
        for first in range(last + 1):
            scores[0, last, first - last - 1 + longest] = rng.normal()
    weight = {}

    def extend(done, chosen, total):
        if done == pieces:
            weight[chosen] = math.exp(total)
            return
        extend(done + 1, chosen, total)
        for last in range(done, pieces):
            extend(last + 1, chosen + ((done, last),), total + scores[0, last, done - last - 1 + longest])

    extend(0, (), 0.0)
    chances, whole = personal_data.segment_chances(scores)
    assert math.isclose(math.exp(whole[0]), sum(weight.values()))
    for last in range(pieces):
        for first in range(last + 1):
            wanted = sum(w for chosen, w in weight.items() if (first, last) in chosen) / sum(weight.values())
            assert math.isclose(chances[0, last, first - last - 1 + longest], wanted)


def test_span_model_on_made_up_texts_it_has_not_seen():
    model, rng = personal_data.trained_model(), random.Random(99)
    right = found = wanted = 0
    for _ in range(500):
        text, spans = personal_data.made_up_text(rng)
        got = {s for pieces in personal_data.stretches(text) for s in model.best(text, pieces)}
        right, found, wanted = right + len(got & set(spans)), found + len(got), wanted + len(spans)
    assert right > 0.98 * found and right > 0.98 * wanted


def test_number_tables_hold_no_personal_data():
    rng = random.Random(6)
    for table in ("12 " * 20_000, " ".join(str(rng.randint(0, 999)) for _ in range(5000))):
        assert personal_data.find_spans(table, personal_data.trained_model()) == ([], [])


def test_masks_of_many_and_of_overlapping_spans(spark):
    # made-up addresses
    rows = [(1, "to a@b.example, " * 20_000, "x", 1), (2, None, "x", None), (3, "", None, 0), (4, "jo@10.0.0.1 and more", "x", 20)]
    docs = spark.createDataFrame(rows, SCHEMA + ", n_chars int")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {1: ("to <email>, " * 20_000, 240_000), 2: (None, None), 3: ("", 0), 4: ("<email> and more", 16)}


def test_licence_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0-only") == (True, {"mit", "gpl"})
    assert licenses.evaluate("(MIT OR GPL-2.0-only) AND GPL-3.0 WITH Some-exception")[0] is False
    assert licenses.evaluate("MIT AND") is None and licenses.evaluate("(MIT") is None


def test_languages_of_a_mixed_text(spark):
    train = spark.createDataFrame([("en", "the thing that this with other " * 20), ("de", "und der nicht zwischen schön " * 20)],
                                  "lang string, text string")
    docs = spark.createDataFrame([(1, "the other thing"), (2, "nicht schön und"), (3, "the thing that with " * 9 + "und der zwischen " * 9),
                                  (4, "12 !?"), (5, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_mixture.predict(docs, language_mixture.learn(train)).collect()}
    assert [got[k]["lang_pred"] for k in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert set(got[3]["languages"]) == {"en", "de"}


def test_odd_rows_keep_their_number(spark, odd):
    for made in (repetition.repetition_features(odd), licenses.scan_licenses(odd), personal_data.personal_data(odd)):
        assert made.count() == 5
        assert made.limit(0).count() == 0
    empty = odd.where("doc_id = 99")
    assert repetition.drop_repetitive(empty).count() == 0
    masked = personal_data.mask_personal_data(odd)
    assert masked.columns == odd.columns and masked.count() == 5
