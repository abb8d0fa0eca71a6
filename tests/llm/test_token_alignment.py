"""Aligned tokens against a plain comparison of all token pairs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from refinery.llm.token_alignment import aligned_tokens, coalesced, overlapping

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTES, PIECES = (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes()

TEXTS = [
    "Plain words, and unbelievably long ones.",
    "naïve café — 漢字 и кириллица 🙂",
    "  two blanks\n\nand lines\t ",
    "special <|endoftext|> and <s> are plain text",
    None,
    "",
    "a mark ▁ that pieces use for the blank",
    "Plain words, and unbelievably long ones.",
    "x",
    "word " * 3000,
]


def spans(sizes):
    ends = np.cumsum(sizes)
    return [(int(end - size), int(end)) for end, size in zip(ends, sizes, strict=True)]


def plainly_aligned(texts):
    """Groups and links of each text, found by comparing every A token with every B token."""
    a, b = Tokenizer.from_str(BYTES), sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    a.encode_special_tokens = True
    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append(([], [], "", []))
            continue
        seen = a.encode(" " + text, add_special_tokens=False)
        ids_b = b.encode(text)
        size_b = [1 if b.is_byte(k) else len(b.id_to_piece(k).replace("▁", " ").encode()) for k in ids_b]
        span_a, span_b = spans([len(token) for token in seen.tokens]), spans(size_b)
        cuts = sorted({end for _, end in span_a} & {end for _, end in span_b})
        groups, start = [], 0
        for cut in cuts:
            sides = [[str(k) for k, (low, high) in zip(ids, side, strict=True) if start <= low and high <= cut] for ids, side in ((seen.ids, span_a), (ids_b, span_b))]
            groups.append("|".join(",".join(side) for side in sides))
            start = cut
        links = [(x, y) for x, (s, e) in zip(seen.ids, span_a, strict=True) for y, (t, f) in zip(ids_b, span_b, strict=True) if s < f and t < e] if len(text) < 1000 else None
        found.append((seen.ids, ids_b, ";".join(groups), links))
    return found


def test_alignment_equals_plain_comparison(spark):
    texts = TEXTS[:-1]
    docs = spark.createDataFrame([(k if k != 8 else None, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, block string")
    rows = {r.doc_id: r for r in aligned_tokens(docs.repartition(3), BYTES, PIECES).collect()}
    wanted = plainly_aligned(texts)
    counts = Counter(pair for *_, links in wanted for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    assert len(rows) == len(texts)
    for k, (ids_a, ids_b, groups, links) in enumerate(wanted):
        row = rows[k if k != 8 else None]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (len(ids_a), len(ids_b), groups, len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[pair] == highest[pair[0]] for pair in links)
        assert row.count_sum == sum(counts[pair] for pair in links)


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, TEXTS[-1]), (2, "\n" * 300_000 + "x")], "doc_id long, text string")
    rows = {r.doc_id: r for r in aligned_tokens(docs, BYTES, PIECES, digest=True).collect()}
    assert rows[1].n_a >= 3000 and len(rows[1].groups) == 64
    assert rows[2].n_links >= max(rows[2].n_a, rows[2].n_b) > 0
    assert aligned_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def test_intervals_coalesce_where_both_sides_end():
    starts, ends = np.array([0, 2, 5, 0, 3, 5]), np.array([2, 5, 6, 3, 5, 6])
    order, group = coalesced(starts, ends, np.array([0, 0, 0, 1, 1, 1]))
    assert {(int(k), int(g)) for k, g in zip(order, group, strict=True)} == {(0, 0), (1, 0), (3, 0), (4, 0), (2, 1), (5, 1)}
    left, right = overlapping(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2)]
