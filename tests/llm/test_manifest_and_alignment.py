"""Merkle proofs, token alignment and archive conversion against plain Python on small tables."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedyard.llm import merkle_manifest as M
from feedyard.llm import rank_bpe
from feedyard.llm import token_alignment as T
from feedyard.llm import web_archives as W


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves, fanout):
    """Root of the leaves and, for each, its siblings by level."""
    nodes, paths = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), fanout):
            run = nodes[k:k + fanout]
            for j, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:])))
            above.append((_sha("".join(d for d, _ in run)), [i for _, m in run for i in m]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(M, "BLOCK", 2)  # so that trees span several blocks
    rows = [(i % 37, "big", _sha(str(i))) for i in range(40)] + [(None, None, "a"), (2, None, "b"), (1, "", "c")]
    rows += [(5, "big", _sha("x"))] * 2  # a repeated row is a leaf of its own
    leaves = spark.createDataFrame(rows, "id long, part string, digest string")
    found = M.merkle_proofs(leaves, "part", ["id"], ["id", "part", "digest"], fanout).withColumn("folded", M.folded_root(F.col("digest"), F.col("path")))
    trees = {p: sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for p in (None, "", "big")}
    solved = {p: _tree([r[2] for r in t], fanout) for p, t in trees.items()}
    root, tops = _tree([solved[p][0] for p in trees], fanout)
    expected = Counter((*r, solved[p][0], root, root, tuple(path + top))
                       for (p, t), top in zip(trees.items(), tops) for r, path in zip(t, solved[p][1]))
    assert Counter((r["id"], r["part"], r["digest"], r["subroot"], r["root"], r["folded"], tuple(map(tuple, r["path"]))) for r in found.collect()) == expected


def test_no_rows_have_no_proofs(spark):
    none = spark.createDataFrame([], "id long, part string, digest string")
    assert M.merkle_proofs(none, "part", ["id"], ["id"]).collect() == []


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "é-")], "a long, b string, c string").select(M.record_digest([F.col("a"), F.col("b"), F.col("c")])).first()
    assert row[0] == _sha("1:7-3:é-")


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return rank_bpe.load_ranks(f"{folder}/byte_bpe_50k.tiktoken"), file.read()


def test_groups_and_links_equal_a_plain_comparison(spark, tokenizers):
    texts = ["The cat sat on the mat, the cat.", "the mat — déjà vu!\n\nüber  alles 12345", "", None, "x▁y", "a\tb  ", " lead", "😀 <s> <|endoftext|>",
             "The cat sat on the mat, the cat."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, `n a.b` int")
    aligned = T.align_texts(docs, *tokenizers)
    groups = {r["doc_id"]: r["groups"] for r in aligned.collect()}
    ranks, model = tokenizers
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    encode, name = rank_bpe.text_encoder(ranks), {i: t for t, i in ranks.items()}
    links, expected = {}, {}
    for i, text in enumerate(texts):
        a, b = (encode(" " + text), pieces.encode(text)) if text else ([], [])
        size_b = [1 if pieces.is_byte(t) else len(pieces.id_to_piece(t).replace("▁", " ").encode()) for t in b]
        if text == "x▁y":  # the mark for a space is not the text's own character
            a = b = []
        ends_a = {sum(len(name[t]) for t in a[:k + 1]): k for k in range(len(a))}
        ends_b = {sum(size_b[:k + 1]): k for k in range(len(b))}
        both = [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
        links[i] = [(a[x], b[y]) for x, y in both]
        starts = [(0, 0), *[(x + 1, y + 1) for x, y in both]]
        expected[i] = ";".join(f"{','.join(map(str, a[p:x + 1]))}|{','.join(map(str, b[q:y + 1]))}" for (p, q), (x, y) in zip(starts, both))
    assert groups == expected
    count = Counter(link for of_text in links.values() for link in of_text)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    support = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in T.with_link_support(aligned).collect()}
    assert support == {i: (len(of_text), sum(count[x] == best[x[1]] for x in of_text), sum(count[x] for x in of_text)) for i, of_text in links.items()}


@pytest.mark.parametrize("text", ["a" + " " * 30000 + "b", "\n" * 20001, "x" * 50000, "word " * 20000])
def test_long_stretches_encode_like_the_same_vocabulary_elsewhere(tokenizers, text):
    other = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert rank_bpe.text_encoder(tokenizers[0])(text) == other.encode(text, add_special_tokens=False).ids


def test_a_million_blanks_are_encoded(tokenizers):
    assert len(rank_bpe.text_encoder(tokenizers[0])(" " * 1_000_000 + "x")) > 0


# Made-up captures: one whose length is declared too short, and one cut off by the end of the file.
ARC_1 = (b"filedesc://a.arc 0.0.0.0 19960923142103 text/plain 68\n1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n\n"
         b"http://a.example/x y 1.2.3.4 19970102030405 text/html 30\nHTTP/1.0 200 OK\r\nA: b\r\n\r\nhello\n\n"
         b"dns:a.example 1.2.3.4 1997 text/dns 4\n1234rest\nhttp://b.example/ 1.2.3.4 19970102030405 text/html 99\ncut")


def test_arc_lines_and_lengths(spark):
    for data in (ARC_1, gzip.compress(ARC_1)):
        first, second, third = W.arc_captures(data, "a.arc")
        assert (first["uri"], first["payload"], first["record_type"], first["date"]) == ("http://a.example/x y", b"hello", "response", "1997-01-02T03:04:05Z")
        assert (second["payload"], second["record_type"], second["date"]) == (b"1234", "resource", "1997-01-01T00:00:00Z")
        assert (third["payload"], third["complete"]) == (b"cut", False)


def test_captures_survive_writing_and_reading(spark, workdir):
    found = list(W.arc_captures(ARC_1, "a.arc"))
    again = [{**c, "record_id": f"urn:uuid:{k}"} for k, c in enumerate(found[:1] * 3)]
    captures = W.with_revisits(spark.createDataFrame(found[1:] + again, W.CAPTURE), F.col("record_id"))
    W.write_warc(captures, f"{workdir}/warc")
    read = {r["record_id"]: r.asDict() for r in W.read_archives(spark, f"{workdir}/warc", W.warc_captures).collect()}
    assert len(read) == 5
    assert [(read[f"urn:uuid:{k}"]["record_type"], read[f"urn:uuid:{k}"]["refers_to"]) for k in range(3)] == \
        [("response", None), ("revisit", "urn:uuid:0"), ("revisit", "urn:uuid:0")]
    for c in found[1:] + again:
        kept = read[c["record_id"]]
        assert all(kept[k] == c[k] for k in ("date", "uri", "ip", "http", "payload_bytes", "payload_digest", "complete", "content_type"))
        assert kept["payload"] in (None, c["payload"])
