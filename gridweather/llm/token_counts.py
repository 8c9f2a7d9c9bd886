"""Token counts that follow edits without encoding whole texts again.

Each text is cut into leaves of about a hundred characters at places where the
tokenizer never joins what stands on both sides: before a single space between
visible characters.  A segment tree over the leaves keeps sums of characters and
tokens.  An edit finds its leaves from the sums, encodes only those, and corrects
the sums on the way up.  Leaves that edits made long are cut again, so later edits stay
cheap, and the tree goes on to the next edits.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF_CHARS = 128
# An edited leaf longer than this is cut again.
LONGEST_LEAF = 4 * LEAF_CHARS
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

COUNTED = "n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"
EDITED = f"text string, n_tokens_before long, n_tokens long, n_encoded_chars long, tree struct<{COUNTED}>"


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> Callable[[str], int]:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """Cut a text at safe places, at least ``LEAF_CHARS`` apart."""
    cuts, at = [0], 0
    while cut := SAFE_CUT.search(text, at + LEAF_CHARS):
        at = cut.start()
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """A text in leaves, with sums of characters and tokens over them."""

    def __init__(self, parts: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count, self.encoded = count, 0
        self._build(parts, tokens)

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        self.parts = parts
        self.width = 1 << max(0, len(parts) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.width)
        for i, (part, n) in enumerate(zip(parts, tokens, strict=True)):
            self.sums[self.width + i] = len(part), n
        for node in range(self.width - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    def _set(self, leaf: int, part: str, tokens: int) -> None:
        self.parts[leaf] = part
        node = self.width + leaf
        self.sums[node] = len(part), tokens
        while node > 1:
            node //= 2
            self._add(node)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at ``at``, and where it stands in the leaf."""
        node = 1
        while node < self.width:
            left = self.sums[2 * node][0]
            node, at = (2 * node, at) if at < left else (2 * node + 1, at - left)
        return node - self.width, at

    @property
    def chars(self) -> int:
        return self.sums[1][0]

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def edit(self, start: int, stop: int, text: str) -> None:
        """Replace characters ``start`` to ``stop`` by ``text``; places beyond the end are the end."""
        start = min(max(start, 0), self.chars)
        stop = min(max(stop, start), self.chars)
        if not self.chars:
            first = last = before = after = 0
        else:
            first, before = self.find(min(start, self.chars - 1))
            last, after = self.find(min(max(stop - 1, start), self.chars - 1))
            before += start == self.chars
            after += stop > start or start == self.chars
        left, right = self.parts[first][:before], self.parts[last][after:]
        merged = left + text + right
        # context: take in neighbours until both ends are safe places to cut again
        while (i := self._filled(first, -1)) is not None and not self._safe(self.parts[i], merged):
            merged, first = self.parts[i] + merged, i
        while (i := self._filled(last, 1)) is not None and not self._safe(merged, self.parts[i]):
            merged, last = merged + self.parts[i], i
        self.encoded += len(merged)
        pieces = leaves(merged) if len(merged) > LONGEST_LEAF else [merged]
        tokens = [self.count(piece) for piece in pieces]
        spare = last + 1 - first - len(pieces)
        if spare < 0:
            # more leaves than before: the tree is built anew from the known counts
            known = self.leaf_tokens
            self._build([*self.parts[:first], *pieces, *self.parts[last + 1:]],
                        [*known[:first], *tokens, *known[last + 1:]])
        else:
            for leaf, piece, n in zip(range(first, last + 1), [*pieces, *[""] * spare], [*tokens, *[0] * spare],
                                      strict=True):
                self._set(leaf, piece, n)

    @property
    def leaf_tokens(self) -> list[int]:
        return [n for _, n in self.sums[self.width:self.width + len(self.parts)]]

    def _filled(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.parts):
            if self.parts[leaf]:
                return leaf
            leaf += step
        return None

    @staticmethod
    def _safe(left: str, right: str) -> bool:
        return SAFE_CUT.match(left[-1:] + right[:2], 1) is not None


def read_ranks(path: str) -> bytes:
    """A vocabulary file; it is read once here and goes to the tasks with the code."""
    with open(path, "rb") as file:
        return file.read()


def count_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``tree``: the number of tokens, and characters and tokens of each leaf.

    Null texts count as empty.
    """
    @F.pandas_udf(COUNTED)
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(ranks)
        for texts in batches:
            parts = [leaves(text or "") for text in texts]
            tokens = [[count(part) for part in own] for own in parts]
            yield pd.DataFrame({"n_tokens": [sum(own) for own in tokens],
                                "leaf_chars": [[len(part) for part in own] for own in parts],
                                "leaf_tokens": tokens})

    return documents.withColumn("tree", trees("text"))


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Apply ``edits`` to texts counted before, and bring their counts up to date.

    ``edits`` is an array of (start, stop, text) in characters, applied in order, each
    to the text as the ones before leave it.  Null edits and null fields change nothing.
    Returns ``doc_id``, the new ``text``, ``n_tokens_before``, ``n_tokens``,
    ``n_encoded_chars``, the characters that had to be encoded for it, and the new ``tree``.
    With further ``edits``, the result can be passed in again.
    """
    @F.pandas_udf(EDITED)
    def edited(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        count = _counter(ranks)
        for texts, chars, tokens, edits in batches:
            rows = []
            for text, sizes, counts, changes in zip(texts, chars, tokens, edits, strict=True):
                parts, at = [], 0
                for size in sizes:
                    parts.append((text or "")[at:at + size])
                    at += size
                tree = TokenTree(parts, [int(n) for n in counts], count)
                before = tree.tokens
                for change in changes if changes is not None else ():
                    if change and None not in (change["start"], change["stop"], change["text"]):
                        tree.edit(change["start"], change["stop"], change["text"])
                filled = [(len(part), n) for part, n in zip(tree.parts, tree.leaf_tokens, strict=True) if part]
                sums = {"n_tokens": tree.tokens, "leaf_chars": [size for size, _ in filled],
                        "leaf_tokens": [n for _, n in filled]}
                rows.append(("".join(tree.parts), before, tree.tokens, tree.encoded, sums))
            yield pd.DataFrame(rows, columns=["text", "n_tokens_before", "n_tokens", "n_encoded_chars", "tree"])

    return counted.select("doc_id", edited("text", "tree.leaf_chars", "tree.leaf_tokens", "edits")
                          .alias("new")).select("doc_id", "new.*")


def recounted(documents: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Count and edit ``documents`` (``doc_id``, ``text``, ``edits``) with the 50k vocabulary.

    The vocabulary's folder is that in TOKENIZER_DIR unless it is given.
    """
    ranks = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return apply_edits(count_tokens(documents, ranks), ranks)
