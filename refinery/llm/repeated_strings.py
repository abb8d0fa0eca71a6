"""Long strings that occur more than once in a corpus, found by a distributed merge sort of suffixes.

Sorting every suffix isn't needed. Each string of the wanted length has an anchor among its first bytes, chosen by content, so
that equal strings have theirs at the same offset. Only suffixes that start at an anchor are sorted, and of these only those
whose first bytes recur.

Tasks sort their suffixes into runs, which travel front-coded: each suffix without what it shares with the one before. A
loser tree merges the runs of a range of the order. It knows how much every waiting suffix shares with the last one it put
out, so it never compares these bytes again. From what neighbours in the order share, and from the bytes before the anchors,
follows which of the strings around an anchor occur again.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.words import stored

_GRAM = 8
#: Bytes whose anchors are sought at a time, suffixes in a run, and suffixes in a range of the order.
_CHUNK_BYTES = 2_000_000
_RUN_SUFFIXES = 50_000
_RANGE_SUFFIXES = 50_000
#: Suffixes drawn for each range to find its bounds.
_DRAWN = 10
_NAME = ["name", "name_2"]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xFF51AFD7ED558CCD)


def _grams(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers."""
    return np.ndarray(max(len(data) - _GRAM + 1, 0), "<u8", data, strides=(1,))


def anchors(data: bytes, length: int, reach: int) -> np.ndarray:
    """For each start of a string of `length` bytes its anchor: the position below `reach` whose next bytes have the least hash."""
    grams = _grams(data)
    least = (_mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    seen = 1
    while seen < reach:
        step = min(seen, reach - seen)
        least, seen = np.minimum(least[:-step], least[step:]), seen + step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[: len(data) - length + 1]


def _pieces(lengths: Iterable[int], length: int, limit: int) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of pieces of bounded size, which overlap so that no string is lost."""
    for k, size in enumerate(lengths):
        for start in range(0, size - length + 1, limit):
            yield k, start, min(size, start + limit + length - 1)


def _anchored(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Anchors of all texts: a hash of the bytes that strings with this anchor share, in how many places it was seen, and one of them."""
    shared, limit = length - reach + 1, _CHUNK_BYTES
    steps = np.append(np.arange(0, shared - _GRAM, _GRAM), shared - _GRAM)
    factors = np.random.default_rng(5).integers(0, 2**63, len(steps), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def chunk(rows: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        data, starts, found = b"".join(row[3] for row in rows), np.cumsum([0] + [len(row[3]) for row in rows]), []
        nearest = anchors(data, length, reach)
        for k in range(len(rows)):
            inside = nearest[starts[k] : starts[k + 1] - length + 1]
            found.append(inside[np.diff(inside, prepend=-1) != 0])
        at, owner = np.concatenate(found), np.repeat(np.arange(len(rows)), [len(part) for part in found])
        key, grams = np.zeros(len(at), dtype=np.uint64), _grams(data)
        for step, factor in zip(steps, factors, strict=True):
            key += _mixed(grams[at + step] ^ factor)
        names = np.array([row[:2] for row in rows], dtype=np.int64)[owner]
        place = at - starts[owner] + np.array([row[2] for row in rows], dtype=np.int64)[owner]
        once = ~pd.DataFrame({"a": names[:, 0], "b": names[:, 1], "c": place}).duplicated().to_numpy()
        key, names, place = key[once], names[once], place[once]
        # What recurs within the chunk is known to, and may scatter: one row stands for it elsewhere.
        code, _ = pd.factorize(key)
        times = np.bincount(code)[code]
        later = pd.Series(code).duplicated().to_numpy()
        key[later] = _mixed(names[later, 0].astype(np.uint64) + place[later].astype(np.uint64))
        return pd.DataFrame({"key": key.view(np.int64), "times": times, "name": names[:, 0], "name_2": names[:, 1], "place": place})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for k, start, end in _pieces(map(len, batch["data"]), length, limit):
                rows.append((batch["name"].iat[k], batch["name_2"].iat[k], start, batch["data"].iat[k][start:end]))
                size += end - start
                if size >= limit:
                    yield chunk(rows)
                    rows, size = [], 0
            if rows:
                yield chunk(rows)

    return texts.mapInPandas(find, "key long, times long, name long, name_2 long, place long")


def shared_bytes(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share `known` bytes at least."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differing.bit_length() + 7) // 8


class _Waiting:
    """The next suffix of a run, with what it shares with the suffix put out last."""

    __slots__ = ("common", "number", "rest", "suffix")

    def __init__(self, run: Iterator[tuple[int, bytes, int]]):
        self.rest, self.suffix = run, b""
        self.advance()

    def advance(self) -> None:
        self.common, tail, self.number = next(self.rest, (-1, b"", -1))
        self.suffix = self.suffix[: self.common] + tail if self.common >= 0 else None


def _match(a: _Waiting, b: _Waiting) -> tuple[_Waiting, _Waiting]:
    """The lesser and the greater of two; what the greater shares with the lesser is noted for its next match."""
    if a.common != b.common:
        return (a, b) if a.common > b.common else (b, a)
    if a.suffix is None or b.suffix is None:
        return (b, a) if a.suffix is None else (a, b)
    known = a.common
    common = shared_bytes(a.suffix, b.suffix, known)
    if a.suffix[common : common + 1] <= b.suffix[common : common + 1]:
        b.common = common
        return a, b
    a.common = common
    return b, a


def merge(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs of (shared bytes, rest, number); yields what each suffix shares with the one before, and its number."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    leaves = [_Waiting(run) for run in runs] + [_Waiting(iter(())) for _ in range(size - len(runs))]
    losers: list[_Waiting | None] = [None] * size
    position = {id(leaf): size + k for k, leaf in enumerate(leaves)}
    winners = leaves
    for start in (size >> k for k in range(1, size.bit_length())):
        matched = [_match(winners[2 * k], winners[2 * k + 1]) for k in range(start)]
        winners = [pair[0] for pair in matched]
        losers[start : 2 * start] = [pair[1] for pair in matched]
    best = winners[0]
    while best.suffix is not None:
        yield best.common, best.number
        node = position[id(best)] >> 1
        best.advance()
        while node:
            best, losers[node] = _match(best, losers[node])
            node >>= 1


def recurring(common: np.ndarray, before: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per sorted suffix the least and greatest number of bytes before it at which a string starts that occurs again; -1 for none.

    `common` is what each suffix shares with the one before in the order, `before` the bytes before it, the nearest first.
    """
    least, greatest = np.full(len(common), -1), np.full(len(common), -1)
    left = np.zeros(len(common), dtype=np.int64)
    for offset in range(before.shape[1] + 1):
        if offset:
            # A text that starts later has no byte here, which differs from all bytes.
            left, _ = pd.factorize(left * 257 + np.where(place < offset, 256, before[:, offset - 1]))
        right = np.cumsum(common < length - offset)
        again = pd.Series(right * len(common) + left).duplicated(keep=False).to_numpy() & (place >= offset)
        greatest[again] = offset
        least[again & (least < 0)] = offset
    return least, greatest


_RUNS = "part int, common binary, sizes binary, tails binary, before binary, name binary, name_2 binary, place binary"
_FOUND = "name long, name_2 long, start long, stop long"


def _runs(marked: DataFrame, bounds: list[bytes], length: int, reach: int) -> DataFrame:
    """Sorted runs of the marked suffixes, front-coded and divided at the bounds; part -1 lists those known to recur."""
    limit = _RUN_SUFFIXES

    def row(part: int, entries: list[tuple]) -> tuple:
        numbers = [np.array([entry[k] for entry in entries], dtype=np.int64).tobytes() for k in (2, 3, 4)]
        if part < 0:
            return part, b"", np.array([len(entry[0]) for entry in entries], dtype=np.int32).tobytes(), b"", b"", *numbers
        common = [0] + [shared_bytes(a[0], b[0]) for a, b in zip(entries, entries[1:], strict=False)]
        tails = [entry[0][known:] for entry, known in zip(entries, common, strict=True)]
        sizes = np.array(list(map(len, tails)), dtype=np.int32)
        return part, np.array(common, dtype=np.int32).tobytes(), sizes.tobytes(), b"".join(tails), b"".join(entry[1].ljust(reach - 1, b"\0") for entry in entries), *numbers

    def coded(entries: list[tuple]) -> pd.DataFrame:
        entries.sort()
        once, known = [], []
        for _, group in groupby(entries, key=lambda entry: entry[:2]):
            first, *others = group
            once.append(first)
            known += [first, *others] if others else []
        parts = [(part, list(group)) for part, group in groupby(once, key=lambda entry: bisect_right(bounds, entry[0][: length - reach + 1]))]
        return pd.DataFrame([row(*part) for part in [*parts, *([(-1, known)] if known else [])]], columns=[c.split()[0] for c in _RUNS.split(", ")])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries: list[tuple] = []
        for batch in batches:
            for name, name_2, data, places in batch.itertuples(index=False):
                for place in map(int, places):
                    before = data[max(place - reach + 1, 0) : place][::-1]
                    entries.append((data[place : place + length], before, name, name_2, place))
                    if len(entries) == limit:
                        yield coded(entries)
                        entries = []
        if entries:
            yield coded(entries)

    return marked.mapInPandas(sort, _RUNS)


def _bounds(marked: DataFrame, length: int, reach: int) -> list[bytes]:
    """Bounds that divide the order of the marked suffixes into ranges of like size, from a few suffixes drawn for each."""
    total = marked.agg(F.sum(F.size("places"))).first()[0] or 0
    ranges = -(-total // _RANGE_SUFFIXES)
    if ranges < 2:
        return []
    places = marked.select("data", F.explode("places").alias("place")).sample(min(1.0, _DRAWN * ranges / total), seed=7)
    heads = places.select(F.substring("data", F.col("place").cast("int") + 1, F.lit(length - reach + 1)).alias("head"))
    drawn = sorted(bytes(r.head) for r in heads.collect())
    return sorted({drawn[k * len(drawn) // ranges] for k in range(1, ranges)}) if drawn else []


def _merged(runs: DataFrame, length: int, reach: int) -> DataFrame:
    """Places where strings recur, from the runs of each range."""

    def decoded(row, first: int) -> Iterator[tuple[int, bytes, int]]:
        end = 0
        for k, (common, size) in enumerate(zip(np.frombuffer(row.common, np.int32).tolist(), np.frombuffer(row.sizes, np.int32).tolist(), strict=True)):
            yield common, row.tails[end : end + size], first + k
            end += size

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        counts = [len(common) // 4 for common in group["common"]]
        starts = np.cumsum([0, *counts])
        runs = [decoded(row, int(first)) for row, first in zip(group.itertuples(index=False), starts, strict=False)]
        order = np.array(list(merge(runs)), dtype=np.int64).reshape(-1, 2)
        name, name_2, place = (np.frombuffer(b"".join(group[c]), np.int64)[order[:, 1]] for c in ("name", "name_2", "place"))
        before = np.frombuffer(b"".join(group["before"]), np.uint8).reshape(-1, reach - 1)[order[:, 1]]
        least, greatest = recurring(order[:, 0], before, place, length)
        found = pd.DataFrame({"name": name, "name_2": name_2, "start": place - greatest, "stop": place - least + length})
        return found[greatest >= 0]

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            name, name_2, place = (np.frombuffer(b"".join(batch[c]), np.int64) for c in ("name", "name_2", "place"))
            stop = place + np.frombuffer(b"".join(batch["sizes"]), np.int32)
            yield pd.DataFrame({"name": name, "name_2": name_2, "start": np.maximum(place - reach + 1, 0), "stop": stop})

    merged = runs.where("part >= 0").groupBy("part").applyInPandas(combine, _FOUND)
    return merged.union(runs.where("part < 0").select("sizes", "name", "name_2", "place").mapInPandas(known, _FOUND))


def _marked(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Each distinct text with places of anchors whose next bytes occur elsewhere too: its names, data and places."""
    place, same = F.struct(*_NAME, "place"), Window.partitionBy("key")
    seen = _anchored(texts, length, reach).withColumn("elsewhere", F.min(place).over(same) != F.max(place).over(same))
    places = seen.where("elsewhere or times > 1").groupBy(*_NAME).agg(F.collect_set("place").alias("places"))
    return texts.join(places, _NAME).groupBy(*_NAME).agg(F.first("data").alias("data"), F.first("places").alias("places"))


def repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes of every text that lie in a string of `length` bytes which also starts anywhere else, in this text or another.

    One row per input row: doc_id, n_bytes (of the text in UTF-8), spans (start and stop of each maximal run of such bytes, in
    order) and kept_sha256 (of the bytes outside them, joined). Repeated rows are copies of each other, so all of a long enough
    text is repeated in them. Null texts are empty; texts below `length` have no spans. A text is held in memory whole. An empty
    table gives an empty result; other columns are ignored. `length` must be at least 64.
    """
    if length < 64:
        raise ValueError("strings must have at least 64 bytes")
    reach = length // 4
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two independent hashes name a text, so that copies are sorted once.
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    named = named.withColumns({"name": F.xxhash64("text"), "name_2": F.xxhash64(F.lit(length), F.col("text"))})
    texts = named.where(F.octet_length("text") >= length).select(*_NAME, F.col("text").cast("binary").alias("data"))
    marked = stored(_marked(texts, length, reach))
    runs = stored(_runs(marked, _bounds(marked, length, reach), length, reach))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, name_2, data, found in batch.itertuples(index=False):
                spans: list[list[int]] = []
                for start, stop in sorted((span["start"], span["stop"]) for span in found):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(stop, spans[-1][1])
                    else:
                        spans.append([start, stop])
                kept, end = hashlib.sha256(), 0
                for start, stop in [*spans, [len(data), len(data)]]:
                    kept.update(data[end:start])
                    end = stop
                rows.append((name, name_2, [{"start": start, "stop": stop} for start, stop in spans], kept.hexdigest()))
            yield pd.DataFrame(rows, columns=[*_NAME, "spans", "kept"])

    found = _merged(runs, length, reach).distinct().groupBy(*_NAME).agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    spans = "array<struct<start: long, stop: long>>"
    repeated = marked.join(found, _NAME).select(*_NAME, "data", "found").mapInPandas(cut, f"name long, name_2 long, spans {spans}, kept string")
    copied = texts.groupBy(*_NAME).count().where("count > 1").select(*_NAME, F.lit(True).alias("copied"))
    size = F.octet_length("text").cast("long")
    plain = named.select("doc_id", *_NAME, size.alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))
    return plain.join(repeated.join(copied, _NAME, "full"), _NAME, "left").select(
        "doc_id",
        "n_bytes",
        F.when(F.col("copied"), whole).otherwise(F.coalesce("spans", F.array().cast(spans))).alias("spans"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "whole")).alias("kept_sha256"),
    )
