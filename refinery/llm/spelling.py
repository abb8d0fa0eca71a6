"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

Words are compared through a bit-sliced index: for every position and letter, one bit per word that has it there. While the
letters of a word are read, two sets of bits follow all indexed words at once: those without an error so far, and those with one.

Two words one letter apart agree in their first or their last half. So words meet in buckets of equal halves, and a bucket
with many words is divided into index blocks, each read by all words of the bucket.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import stored

#: Words in an index block.
_BLOCK_WORDS = 4096


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Words of all texts with their numbers of occurrences: word, n.

    A word is a whole run of letters A-Z, a-z and U+00C0 to U+00FF, its A-Z lower-cased. Null and empty texts have none.
    """
    # In Latin-1 these letters are one byte each, other characters turn into "?", and lower() changes only A-Z.
    runs = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % min_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(runs.findall((text or "").encode("latin-1", "replace").lower()))
            yield pd.DataFrame([(word.decode("latin-1"), n) for word, n in found.items()], columns=["word", "n"], dtype=object)

    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Bit k of `at[position, letter]` is set if word k has that letter at that position."""

    def __init__(self, words: list[str]):
        self.words = words
        self.at: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.sized: defaultdict[int, int] = defaultdict(int)
        for k, word in enumerate(words):
            self.sized[len(word)] |= 1 << k
            for place in enumerate(word):
                self.at[place] |= 1 << k

    def one_letter_away(self, word: str) -> Iterator[int]:
        """Numbers of the words that replace one letter of `word` or have one more."""
        exact, replaced, longer = (1 << len(self.words)) - 1, 0, 0
        for position, letter in enumerate(word):
            same = self.at.get((position, letter), 0)
            longer = (longer | exact) & self.at.get((position + 1, letter), 0)
            replaced = replaced & same | exact & ~same
            exact &= same
        found = replaced & self.sized.get(len(word), 0) | (longer | exact) & self.sized.get(len(word) + 1, 0)
        while found:
            lowest = found & -found
            yield lowest.bit_length() - 1
            found ^= lowest


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word, n) that differ by one inserted, deleted or replaced letter, both ways round.

    Columns: word, near, near_n. Words need at least two letters.
    """
    length = F.length("word")

    def halves(short: F.Column) -> list[F.Column]:
        half = F.floor(short / 2).cast("int")
        sides = (("first", F.substring("word", F.lit(1), half)), ("last", F.substring("word", length - half + 1, half)))
        return [F.struct(short.alias("short"), F.lit(side).alias("side"), part.alias("part")) for side, part in sides]

    # A word meets those of its own length and one more, and as the longer one those of one less.
    bucketed = words.withColumn("bucket", F.explode(F.array(*halves(length), *halves(length - 1))))
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("size"), F.min(length).alias("shortest"))
    # Two longer words of a bucket meet in another one, so one without a shorter word has no pair of its own.
    sizes = sizes.where((F.col("size") > 1) & (F.col("shortest") == F.col("bucket.short")))
    blocks = F.ceil(F.col("size") / _BLOCK_WORDS)
    members = bucketed.join(sizes, "bucket").select("bucket", "word", "n", blocks.alias("blocks"))
    indexed = members.withColumn("block", F.pmod(F.xxhash64("word"), "blocks")).withColumn("asks", F.lit(False))
    asking = members.where(F.length("word") == F.col("bucket.short"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    columns = [F.col("bucket.short").alias("short"), (F.col("bucket.side") == "last").alias("last"), F.col("bucket.part").alias("part"), "block", "asks", "word", "n"]
    rows = indexed.select(columns).union(asking.select(columns))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, kept, index = None, [], None
        for batch in batches:
            found = []
            for short, last, part, number, asks, word, n in batch.itertuples(index=False, name=None):
                if (short, last, part, number) != block:
                    block, kept, index = (short, last, part, number), [], None
                if not asks:
                    kept.append((word, n))
                    continue
                index = index or PositionIndex([word for word, _ in kept])
                for other, other_n in map(kept.__getitem__, index.one_letter_away(word)):
                    # Pairs that agree in both halves are found among the first halves.
                    if not last or word[: short // 2] != other[: short // 2]:
                        found.append((word, other, other_n))
                        if len(other) > len(word):
                            found.append((other, word, n))
            yield pd.DataFrame(found, columns=["word", "near", "near_n"], dtype=object)

    keys = ["short", "last", "part", "block"]
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, "asks")
    return ordered.mapInPandas(find, "word string, near string, near_n long")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """The last form that each word (word, form) leads to, where no chain is longer than 2 ** steps."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    for _ in range(steps):
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """One row per word of (word, n): word, form, root, n, n_near, form_n.

    `n_near` counts the words one letter away. `form` is the most frequent of them (of equal ones the first in code-point
    order) if it is at least `ratio` times as frequent, else null; `form_n` is its frequency. `root` is where the forms of
    forms end, or the word itself. Words must be distinct, with two letters or more; rows with a null word or count are left
    out, other columns are ignored, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).dropna())
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("first")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first)
    usual = F.col("n") * ratio <= -F.col("first.rank")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("first.rank")).alias("form_n"),
    )
    judged = stored(judged)
    # Each form is `ratio` times as frequent as the one before, which bounds the length of a chain of 64-bit counts.
    roots = _roots(judged.where("form is not null"), math.ceil(math.log2(63 / math.log2(ratio) + 1)))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
