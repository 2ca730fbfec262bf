"""Aligned tokens against a plain loop over the tokens of each whole text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimcohort.llm import alignment, queries

FILES = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FILES, reason="TOKENIZER_DIR names no folder of vocabularies")

# Made-up texts with characters of several bytes, special names and odd white space.
ODD = [
    "Hello world, it's  fine.   Really\n\n  indented\ttab ",
    "naïve café — “quotes” 日本語のテキスト 🙂🙂 👩‍👩‍👧 z̷a̷",
    "<|endoftext|> and <s> or </s> <unk> <0x41> ▁ plain ▁text",
    " leading", "trailing  ", "\n", " ", "a" * 300, "ﬁ ligature ① ½", "x\x00y\x1c z\x85 q  r　 s",
    "1234567 don't WE'LL", "مرحبا بالعالم नमस्ते", "Hello world, it's  fine.", "Hello world, it's  fine.",
]


def plain(text: str | None, first: Tokenizer, second, letters: dict[str, int]):
    """Groups of token ids, found from the joined bytes of all tokens of the text."""
    if not text:
        return []
    whole = f" {text}"
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(whole, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        name = second.id_to_piece(i)
        byte = second.is_byte(i)
        b.append((i, bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != whole.encode() for side in (a, b)):
        return []
    groups, at_a, at_b, own_a, own_b = [], 0, 0, [], []
    while a or b:
        if at_a <= at_b and a:
            i, t = a.pop(0)
            own_a.append(i)
            at_a += len(t)
        else:
            i, t = b.pop(0)
            own_b.append(i)
            at_b += len(t)
        if at_a == at_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def test_groups_and_counts_equal_a_plain_loop(spark, texts, tmp_path):
    rows = [*enumerate([*texts, *ODD])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    first = Tokenizer.from_file(f"{FILES}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FILES}/piece_bpe_32k.model")
    groups = {i: plain(t, first, second, alignment.byte_letters()) for i, t in rows}
    count = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)

    found = {r.doc_id: r for r in queries.tokenizer_alignment(spark, str(tmp_path), FILES).collect()}
    assert found.keys() == groups.keys()
    assert sum(map(bool, groups.values())) > len(texts) / 2
    for i, own in groups.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        links = [(a[-1], b[-1]) for a, b in own]
        assert found[i][1:] == (
            sum(len(a) for a, _ in own),
            sum(len(b) for _, b in own),
            len(own),
            len(own),
            sum(count[x] == top[x[1]] for x in links),
            sum(count[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        ), rows[i]


def test_an_empty_table_has_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.tokenizer_alignment(spark, str(tmp_path), FILES).count() == 0


def test_clashing_columns_stay(spark, odd_docs):
    model = alignment.Alignment(f"{FILES}/byte_bpe_50k.json", f"{FILES}/piece_bpe_32k.model")
    assert model.align(odd_docs).columns == [*odd_docs.columns, "aligned"]
