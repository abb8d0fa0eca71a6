"""How the tokens of two tokenizers line up on the same texts, and which token pairs go together in a corpus.

All tokens of both sides are byte intervals of a text. Sorted by start, with the running maximum of their ends, they fall
into groups: a new one begins where a start reaches that maximum. Texts are worked on in blocks of bounded size. Each
block lists its distinct token pairs once, so that corpus-wide counts come back to a block and not to every occurrence.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.words import stored

#: Characters of text in a block; a longer text is a block of its own.
_BLOCK_CHARS = 4_000_000
#: Characters that are encoded in one call, which bounds the tokenizers' own objects.
_CALL_CHARS = 250_000
_BLOCKS = (
    "block string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
    "pairs array<long>, holding array<int>, sizes binary, codes binary, times binary"
)
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _byte_alphabet() -> dict[str, int]:
    """Characters that byte-level vocabularies write for bytes: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class _Side:
    """One tokenizer: the token ids of texts and the bytes of each id."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        self.after = {mark: np.array([b"%s%d" % (mark, k) for k in range(len(pieces))], dtype=object) for mark in (b"", b",", b"|", b";")}


#: How byte-level BPE divides a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level(definition: str) -> _Side:
    """A byte-level BPE from its JSON definition; it reads texts with a space before them.

    Such a definition numbers its tokens in order of merging, so it also serves as ranks for the faster of two libraries.
    That one gives up on white space of some hundred thousand characters, which the other reads.
    """
    parts = json.loads(definition)
    if parts["normalizer"] or parts["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError("not a plain byte-level tokenizer")
    alphabet, special = _byte_alphabet(), {token["content"] for token in parts["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, name)): k for name, k in parts["model"]["vocab"].items() if name not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    patient = Tokenizer.from_str(definition)
    patient.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        try:
            return fast.encode_ordinary(text)
        except BaseException as failure:  # the library's own panic is not an Exception
            if type(failure).__name__ != "PanicException":
                raise
            return patient.encode(text, add_special_tokens=False).ids

    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, k in ranks.items():
        pieces[k] = piece
    return _Side(lambda texts: [encode(" " + text) for text in texts], pieces)


@cache
def piece_level(model: bytes) -> _Side:
    """A sentencepiece model, which puts the space before a text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece(k: int) -> bytes:
        name = processor.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if processor.is_byte(k) else name.replace("▁", " ").encode()

    return _Side(lambda texts: processor.encode(texts, num_threads=1), [piece(k) for k in range(processor.get_piece_size())])


def coalesced(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all intervals by start, and in that order the number of each one's group."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(opens) - 1


def overlapping(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping pairs of two sorted rows of intervals, each without overlaps in itself."""
    first = np.searchsorted(ends_b, starts_a, side="right")
    counts = np.searchsorted(starts_b, ends_a, side="left") - first
    left = np.repeat(np.arange(len(starts_a)), counts)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)


def _align(texts: list[str], a: _Side, b: _Side) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Per text its numbers of A tokens, B tokens and groups, and its groups; per link its text and packed pair of ids."""
    ids_a, ids_b = a.encode(texts), b.encode(texts)
    for k, text in enumerate(texts):
        # Byte-level tokens always spell their text; pieces may not.
        if not text or b"".join(map(b.pieces.__getitem__, ids_b[k])) != b" " + text.encode():
            ids_a[k] = ids_b[k] = []
    counts = np.array([[len(x), len(y)] for x, y in zip(ids_a, ids_b, strict=True)], dtype=np.int64).reshape(-1, 2)
    tokens = [np.fromiter(chain.from_iterable(side), dtype=np.int64, count=n) for side, n in zip((ids_a, ids_b), counts.sum(axis=0), strict=True)]
    # Both sides cover the same bytes, so laid end to end the texts stay aligned.
    ends = [np.cumsum(side.lengths[found]) for side, found in zip((a, b), tokens, strict=True)]
    starts = [end - side.lengths[found] for end, side, found in zip(ends, (a, b), tokens, strict=True)]
    owner = [np.repeat(np.arange(len(texts)), counts[:, k]) for k in (0, 1)]

    side = np.repeat([0, 1], [len(tokens[0]), len(tokens[1])])
    order, group = coalesced(np.concatenate(starts), np.concatenate(ends), side)
    inside = np.lexsort((side[order], group))
    order, group = order[inside], group[inside]
    text_of, side, token = np.concatenate(owner)[order], side[order], np.concatenate(tokens)[order]
    new_text, new_group, new_side = (np.diff(values, prepend=-1) != 0 for values in (text_of, group, side))
    written = np.empty(len(order), dtype=object)
    for mark, where in ((b"", new_text), (b";", new_group & ~new_text), (b"|", new_side & ~new_group), (b",", ~new_side & ~new_group)):
        for which, kind in enumerate((a, b)):
            chosen = where & (side == which)
            written[chosen] = kind.after[mark][token[chosen]]
    stops = np.cumsum(counts.sum(axis=1))
    groups = [b"".join(written[stop - size : stop]) for stop, size in zip(stops, counts.sum(axis=1), strict=True)]
    n_groups = np.bincount(text_of[new_group], minlength=len(texts))

    left, right = overlapping(starts[0], ends[0], starts[1], ends[1])
    return np.column_stack([counts, n_groups]), groups, owner[0][left], tokens[0][left] << 32 | tokens[1][right]


def _cut(lengths: list[int], limit: int) -> Iterator[slice]:
    """Slices of neighbours whose lengths add up to the limit at most, or of a single longer one."""
    start = total = 0
    for k, length in enumerate(lengths):
        if k > start and total + length > limit:
            yield slice(start, k)
            start, total = k, 0
        total += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def _block(ids: list, texts: list[str], a: _Side, b: _Side, digest: bool) -> dict:
    parts, base = [], 0
    for part in _cut([len(text) for text in texts], _CALL_CHARS):
        numbers, groups, owner, pair = _align(texts[part], a, b)
        shown = [hashlib.sha256(g).hexdigest() if g and digest else g.decode() for g in groups]
        parts.append((numbers, shown, owner + base, pair))
        base += len(shown)
    numbers, owner, pair = (np.concatenate([part[k] for part in parts]) for k in (0, 2, 3))
    code, pairs = pd.factorize(pair)
    # Distinct pairs of a text with their number of links: a text holds a pair once, however often it is linked.
    held, times = np.unique(owner * max(len(pairs), 1) + code, return_counts=True)
    text_of, code = np.divmod(held, max(len(pairs), 1))
    return {
        "block": uuid.uuid4().hex,
        "doc_id": ids,
        "n_a": numbers[:, 0],
        "n_b": numbers[:, 1],
        "n_groups": numbers[:, 2],
        "n_links": np.bincount(owner, minlength=len(texts)),
        "groups": [g for part in parts for g in part[1]],
        "pairs": pairs,
        "holding": np.bincount(code, minlength=len(pairs)).astype(np.int32),
        "sizes": np.bincount(text_of, minlength=len(texts)).astype(np.int32).tobytes(),
        "codes": code.astype(np.int32).tobytes(),
        "times": times.astype(np.int32).tobytes(),
    }


def aligned_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """Aligned tokens of every text: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    `byte_tokenizer` is the JSON definition of a byte-level tokenizer (A), `piece_model` a sentencepiece model (B). `groups`
    lists the ids of each group as `a1,a2|b1;a3|b2,b3`, or with `digest` the SHA-256 of that, which takes less room. Links are
    the overlapping pairs of an A and a B token. A pair's count is the number of rows that hold it: `count_sum` adds the
    counts of a text's links, and `n_best` counts the links whose count is the highest of their A token, ties included.

    Null and empty texts, and texts that a tokenizer changes (so that its tokens don't spell them), have no tokens: zeros
    and empty groups. Repeated rows each count and each get a row, as do rows without id. An empty table gives an empty
    result; other columns are ignored. A text is held in memory whole with its tokens.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = byte_level(byte_tokenizer), piece_level(piece_model)
        for batch in batches:
            ids = [None if pd.isna(k) else int(k) for k in batch["id"]]
            texts = [text or "" for text in batch["text"]]
            for part in _cut([len(text) for text in texts], _BLOCK_CHARS):
                yield pd.DataFrame([_block(ids[part], texts[part], a, b, digest)])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes, codes, times = (np.frombuffer(part, dtype=np.int32) for part in (row.sizes, row.codes, row.times))
                counts, best = np.zeros(len(row.pairs), dtype=np.int64), np.zeros(len(row.pairs), dtype=np.int64)
                if row.position is not None:
                    counts[row.position], best[row.position] = row.count, row.best
                totals = np.zeros((len(codes) + 1, 2), dtype=np.int64)
                np.cumsum(np.column_stack([best[codes] * times, counts[codes] * times]), axis=0, out=totals[1:])
                stops = np.cumsum(sizes)
                sums = totals[stops] - totals[stops - sizes]
                whole = {name: getattr(row, name) for name in ("n_a", "n_b", "n_groups", "n_links")}
                ids = pd.array([None if pd.isna(k) else int(k) for k in row.doc_id], dtype="Int64")
                yield pd.DataFrame({"doc_id": ids, **whole, "n_best": sums[:, 0], "count_sum": sums[:, 1], "groups": pd.Series(row.groups, dtype=object)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = stored(texts.mapInPandas(encode, _BLOCKS))
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holding")).alias("position", "held"))
    held = held.select("block", "position", F.col("held.pairs").alias("pair"), F.col("held.holding").alias("holding"))
    counts = held.groupBy("pair").agg(F.sum("holding").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    back = held.join(judged, "pair").groupBy("block").agg(F.collect_list(F.struct("position", "count", "best")).alias("found"))
    columns = [F.col(f"found.{name}").alias(name) for name in ("position", "count", "best")]
    return blocks.join(back, "block", "left").select(*blocks.columns, *columns).mapInPandas(judge, _RESULT)
