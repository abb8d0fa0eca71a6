"""Secrets in texts: fixed patterns, and formats learnt from them as probabilistic automata.

The values that the patterns find are labelled credentials. Per kind their character classes form a prefix tree whose
statistically compatible states are merged into an automaton. A long token whose likelihood under such an automaton is
typical of the credentials it was built from is reported as well.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.words import stored

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_KINDS = ("assign", "access", "hex", "learnt")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_CLASSES = str.maketrans({c: "0" if c.isdigit() else "h" if c in "abcdef" else "l" if c.islower() else "U" if c.isupper() else "-" for c in map(chr, range(33, 127))})
_END = "$"

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, as (start, end, kind)."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    spans += [(m.start(), m.end(), kind) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], _KINDS.index(span[2])))


@dataclass
class Automaton:
    """Counts of moves by state and symbol, and the usual log-likelihood per symbol with its spread."""

    moves: list[dict[str, tuple[int, int]]]
    usual: float = 0.0
    spread: float = 0.0

    def likelihood(self, token: str) -> float:
        """Mean log-likelihood per symbol of a token's character classes; minus infinity if it can't be read."""
        state, total, symbols = 0, 0.0, token.translate(_CLASSES) + _END
        for symbol in symbols:
            out = self.moves[state]
            if symbol not in out:
                return -math.inf
            count, following = out[symbol]
            total += math.log(count / sum(n for n, _ in out.values()))
            state = following
        return total / len(symbols)

    def typical(self, token: str) -> bool:
        """Whether a token is as likely as the credentials are, neither less nor more."""
        return abs(self.likelihood(token) - self.usual) <= 2 * self.spread + 1e-3


def infer(values: list[str], confidence: float = 0.01) -> Automaton:
    """Merge the compatible states of the prefix tree of the values (Hoeffding bound at `confidence`)."""
    tree: list[dict[str, list[int]]] = [{}]
    for value in values:
        state = 0
        for symbol in value.translate(_CLASSES) + _END:
            if symbol not in tree[state]:
                tree[state][symbol] = [0, len(tree)]
                tree.append({})
            tree[state][symbol][0] += 1
            state = tree[state][symbol][1]
    bound = math.sqrt(0.5 * math.log(2 / confidence))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = (sum(count for count, _ in tree[k].values()) for k in (a, b))
            if not n or not m:
                if n != m:
                    return False
                continue
            for symbol in tree[a].keys() | tree[b].keys():
                (x, to_a), (y, to_b) = tree[a].get(symbol, (0, None)), tree[b].get(symbol, (0, None))
                if abs(x / n - y / m) > bound * (n**-0.5 + m**-0.5):
                    return False
                if to_a is not None and to_b is not None:
                    pairs.append((to_a, to_b))
        return True

    def fold(kept: int, gone: int) -> None:
        pairs = [(kept, gone)]
        while pairs:
            kept, gone = pairs.pop()
            for symbol, (count, following) in tree[gone].items():
                if symbol in tree[kept]:
                    tree[kept][symbol][0] += count
                    pairs.append((tree[kept][symbol][1], following))
                else:
                    tree[kept][symbol] = [count, following]

    # Folding can give any kept state new moves, so the next open move is looked up afresh each time.
    red = [0]
    while move := next(((parent, symbol) for parent in red for symbol in sorted(tree[parent]) if tree[parent][symbol][1] not in red), None):
        parent, symbol = move
        state = tree[parent][symbol][1]
        match = next((known for known in red if compatible(known, state)), None)
        if match is None:
            red.append(state)
        else:
            tree[parent][symbol][1] = match
            fold(match, state)
    place = {state: k for k, state in enumerate(red)}
    automaton = Automaton([{symbol: (count, place[following]) for symbol, (count, following) in tree[state].items()} for state in red])
    scores = [automaton.likelihood(value) for value in values]
    automaton.usual = sum(scores) / len(scores)
    automaton.spread = math.sqrt(sum((score - automaton.usual) ** 2 for score in scores) / len(scores))
    return automaton


def train(docs: DataFrame, max_values: int = 300) -> list[Automaton]:
    """One automaton per kind from at most `max_values` different credentials of it, chosen by hash.

    Kinds with fewer than 20 credentials get none. Values under 16 characters are not used: words are as long.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].dropna():
                for start, end, kind in pattern_spans(text):
                    value = _ASSIGN.match(text, start, end).group(2) if kind == "assign" else text[start:end]
                    if 16 <= len(value) <= 200:
                        rows.append((kind, value))
            yield pd.DataFrame(rows, columns=["kind", "value"]).drop_duplicates()

    found = stored(docs.select("text").mapInPandas(read, "kind string, value string").distinct())
    automata = []
    for kind in _KINDS[:3]:
        chosen = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_values).collect()
        if len(chosen) >= 20:
            automata.append(infer([row["value"] for row in chosen]))
    return automata


def all_spans(text: str, automata: list[Automaton]) -> list[Span]:
    """The patterns' spans and those of other tokens with a learnt format."""
    base = pattern_spans(text)
    free = [m for m in _TOKEN.finditer(text) if any(map(str.isdigit, m.group())) and any(map(str.isalpha, m.group()))]
    free = [m for m in free if not any(start < m.end() and m.start() < end for start, end, _ in base)]
    learnt = [(m.start(), m.end(), "learnt") for m in free if any(automaton.typical(m.group()) for automaton in automata)]
    return sorted(base + learnt, key=lambda span: (span[0], _KINDS.index(span[2])))


def find_secrets(docs: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Per row: doc_id, counts of the patterns' spans by kind, their digest, and all spans as `kind:start:end`.

    Positions are code points, ends exclusive. Null and empty texts have no spans. Repeated rows each get a row;
    other columns are ignored.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                spans = all_spans(text or "", automata)
                written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
                base = ",".join(span for span in written if not span.startswith("learnt"))
                counts = [sum(kind == wanted for _, _, kind in spans) for wanted in _KINDS[:3]]
                rows.append((doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(written)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]).astype({"doc_id": "Int64"})

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(read, schema)
