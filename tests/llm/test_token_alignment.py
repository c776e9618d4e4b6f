"""Token alignment against whole-text tokenizing and a comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import queries

# Made-up texts: runs of spaces, control strings, other scripts, joined and repeated words.
TEXTS = [
    "the cat sat on the mat, and the cat slept",
    "the cat sat on the mat, and the cat slept",
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs \r\n here  ",
    "<s> and </s> and <|endoftext|> are text; <unk> too",
    "über 你好世界 \U0001f600\U0001f468‍\U0001f469 é́ café x　y\x85z",
    "a ▁ sign that one vocabulary keeps for spaces",
    "x\x1c y \x1c z \x00 nul",
    "antidisestablishmentarianism " * 40 + "0123456789" * 30,
    "end with a space ",
    "\n",
    "can't won't I'll don 't  's",
]


def _tokens(folder: str):
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The byte-level alphabet: printable characters stand for themselves, the others follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(code): code for code in printable}
    byte_of |= {chr(256 + place): code for place, code in enumerate(code for code in range(256) if code not in printable)}

    def both(text: str):
        first = [(i, bytes(byte_of[c] for c in plain.id_to_token(i))) for i in plain.encode(" " + text, add_special_tokens=False).ids]
        second = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
        return first, second

    return both


def _spans(tokens):
    at, found = 0, []
    for number, data in tokens:
        found.append((number, at, at + len(data)))
        at += len(data)
    return found


def _expected(texts, both):
    rows, held = [], Counter()
    for text in texts:
        first, second = both(text) if text else ([], [])
        if not b"".join(data for _, data in first) == b"".join(data for _, data in second) == b" " + (text or "").encode():
            first, second = [], []
        first, second = _spans(first), _spans(second)
        ends = sorted({end for *_, end in first} & {end for *_, end in second})
        groups, start = [], 0
        for end in ends:
            inside = [",".join(str(i) for i, a, b in side if start <= a and b <= end) for side in (first, second)]
            groups.append("|".join(inside))
            start = end
        links = [(i, j) for i, a, b in first for j, c, d in second if a < d and c < b]
        held.update(set(links))
        rows.append((len(first), len(second), groups, links))
    best = {}
    for (i, _), documents in held.items():
        best[i] = max(best.get(i, 0), documents)
    return [
        (a, b, len(groups), len(links), sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in rows
    ]


def test_alignment_equals_comparing_every_pair(spark, tmp_path):
    rows = [(number, text, "x") for number, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = _expected(TEXTS, _tokens(os.environ["TOKENIZER_DIR"]))
    for number, text in enumerate(TEXTS):
        assert tuple(found[number][name] for name in names) == expected[number], text
    assert expected[0][0] > 0 and expected[2][0] == expected[8][0] == 0


def test_alignment_of_real_texts(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    short = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 1200")
    short.write.parquet(f"{folder}/documents.parquet")
    texts = dict(short.select("doc_id", "text").collect())
    expected = dict(zip(texts, _expected(texts.values(), _tokens(os.environ["TOKENIZER_DIR"]))))
    found = queries.aligned_tokens(spark, folder)
    assert {row[0]: tuple(row[name] for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for row in found.collect()} == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.aligned_tokens(spark, str(tmp_path)).count() == 0
