"""Segment tree that incrementally maintains a document's token count as it is edited.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. The text
can therefore be split into segments of whole pre-tokens that are counted independently, and an edit
only requires re-encoding the segments it touches.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import regex
import tiktoken

# Pre-tokenization pattern that corresponds to the rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-token boundaries that depend only on the two adjacent characters: between non-whitespace and
# whitespace, and between a letter or digit and a punctuation mark.
_SEGMENT_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ん一-龥])(?=[!-/:-@、。，])"
)

# tiktoken is quadratic in pre-token length, so longer segments use this module's own BPE merge.
_LONG_SEGMENT_THRESHOLD = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file into a token-to-rank mapping."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Segmenter:
    """Splits text into segments of whole pre-tokens and counts their tokens."""

    def __init__(self, ranks: dict[bytes, int], segment_chars: int) -> None:
        self.ranks = ranks
        self.segment_chars = segment_chars
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def cut(self, text: str) -> list[str]:
        """Split text into segments of at least `segment_chars`, unless the whole text is shorter."""
        offsets = [0]
        search_end = len(text) - self.segment_chars + 1
        while boundary := _SEGMENT_BOUNDARY.search(
            text, offsets[-1] + self.segment_chars, max(search_end, 0)
        ):
            offsets.append(boundary.start())
        return [text[start:end] for start, end in pairwise([*offsets, len(text)])]

    def count(self, segment: str) -> int:
        if len(segment) <= _LONG_SEGMENT_THRESHOLD:
            return len(self.encoding.encode_ordinary(segment))
        return sum(
            self._count_merged(pre_token.encode())
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, segment)
        )

    def _count_merged(self, pre_token: bytes) -> int:
        """Count a pre-token's BPE tokens, merging adjacent pairs by lowest rank, leftmost first."""
        if pre_token in self.ranks:
            return 1
        size = len(pre_token)
        ends = {i: i + 1 for i in range(size)}
        starts = {i + 1: i for i in range(size)}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if 0 < middle < size:
                start, end = starts[middle], ends[middle]
                if (rank := self.ranks.get(pre_token[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, middle, end))

        for middle in range(size):
            push_candidate(middle)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends.get(start) == middle and ends.get(middle) == end:
                del ends[middle], starts[middle]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return len(ends)


def _subtree_sums(leaves: Sequence[int]) -> list[int]:
    sums = [0] * len(leaves) + list(leaves)
    for node in range(len(leaves) - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


class TokenTree:
    """A complete binary tree over segments that stores character and token counts per subtree.

    Node 1 is the root, and node n has children 2n and 2n + 1. Unused leaves are empty.
    """

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]) -> None:
        offsets = accumulate(char_sums[len(char_sums) // 2 :], initial=0)
        self.segments = [text[start:end] for start, end in pairwise(offsets)]
        self.char_sums = char_sums
        self.token_sums = token_sums

    @classmethod
    def of(cls, text: str, segmenter: Segmenter) -> TokenTree:
        tree = cls("", [], [])
        segments = segmenter.cut(text)
        tree._lay_out([(segment, segmenter.count(segment)) for segment in segments])
        return tree

    def text(self) -> str:
        return "".join(self.segments)

    def n_tokens(self) -> int:
        return self.token_sums[1]

    def _lay_out(self, leaves: list[tuple[str, int]]) -> None:
        leaves = [leaf for leaf in leaves if leaf[0]]
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        segments, token_counts = zip(*leaves, *[("", 0)] * (capacity - len(leaves)))
        self.segments = list(segments)
        self.char_sums = _subtree_sums([len(segment) for segment in segments])
        self.token_sums = _subtree_sums(token_counts)

    def _locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing `offset`, clamped to the text."""
        offset = max(min(offset, self.char_sums[1] - 1), 0)
        node, start = 1, 0
        while node < len(self.segments):
            node *= 2
            if start + self.char_sums[node] <= offset:
                start += self.char_sums[node]
                node += 1
        return node - len(self.segments), start

    def _set(self, leaf: int, segment: str, token_count: int) -> None:
        node = leaf + len(self.segments)
        char_delta = len(segment) - self.char_sums[node]
        token_delta = token_count - self.token_sums[node]
        self.segments[leaf] = segment
        while node:
            self.char_sums[node] += char_delta
            self.token_sums[node] += token_delta
            node //= 2

    def edit(
        self, offset: int, deleted: int, inserted: str, segmenter: Segmenter
    ) -> int:
        """Replace a range of characters and return the number of characters re-encoded.

        The region includes the character on each side of the edit, so its boundaries remain valid.
        """
        offset = max(min(offset, self.char_sums[1]), 0)
        end = offset + max(deleted, 0)
        (first_leaf, start), (last_leaf, _) = self._locate(offset - 1), self._locate(
            end
        )
        region = "".join(self.segments[first_leaf : last_leaf + 1])
        region = region[: offset - start] + inserted + region[end - start :]
        new_leaves = [
            (segment, segmenter.count(segment)) for segment in segmenter.cut(region)
        ]
        n_unused = last_leaf + 1 - first_leaf - len(new_leaves)
        if n_unused >= 0:
            for leaf, (segment, token_count) in enumerate(
                new_leaves + [("", 0)] * n_unused, first_leaf
            ):
                self._set(leaf, segment, token_count)
        else:
            old_leaves = list(zip(self.segments, self.token_sums[len(self.segments) :]))
            self._lay_out(
                old_leaves[:first_leaf] + new_leaves + old_leaves[last_leaf + 1 :]
            )
        return len(region)
