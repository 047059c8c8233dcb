"""Streaming byte-pair encoding and decoding with bounded state (based on Berglund and van der Merwe, 2023)."""

import codecs
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# Sentinel that ends a text segment. It is never merged, so no merge crosses it, and it is emitted as a token.
BOUNDARY = -1

_DELETED = -2
_NO_MERGE = np.iinfo(np.int16).max


class MergeTransducer:
    """Apply BPE merges to a stream of symbols, buffering only a bounded suffix between blocks.

    ``merges`` are (left, right, merged) token IDs, highest priority first. Each must create a new token from base
    symbols or earlier merges, as in tokenizer training.

    Future input can only invalidate a token through a chain of successively later merges, each extending one token
    further left. ``reach`` tracks these chains: the maximum distance from a token's start at which a symbol can still
    affect that token. The largest reach is the ``lookahead``, beyond which a token is final.

    Merges commute if they neither compete for a token nor depend on each other. Each is scheduled in the earliest
    stage (stored in ``_waves``) after all its dependencies, and each stage is applied to a block in one vectorized step.
    """

    def __init__(self, merges: Sequence[Sequence[int]]):
        lengths, stages = defaultdict(lambda: 1), []
        reach = defaultdict(int)
        min_left_stage = defaultdict(int)
        min_right_stage = defaultdict(int)
        for left, right, merged in merges:
            if merged in lengths:
                raise ValueError(
                    f"Token {merged} is made by a merge after it was already made or used."
                )
            lengths[merged] = lengths[left] + lengths[right]
            reach[left] = reach[merged] = max(reach[left], lengths[left] + reach[right])
            stages.append(max(min_left_stage[left], min_right_stage[right]))
            min_left_stage[merged] = min_right_stage[merged] = next_stage = (
                stages[-1] + 1
            )
            min_left_stage[right], min_right_stage[left] = max(
                min_left_stage[right], next_stage
            ), max(min_right_stage[left], next_stage)
        self.lookahead = max(reach.values(), default=0)
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair(left, right))
        self._waves = np.array([*stages, _NO_MERGE], np.int16)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(2_147_483_659) + right

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge ``symbols``, storing each token at its first symbol's position and ``_DELETED`` at the others."""
        tokens = np.concatenate([[BOUNDARY], symbols, [BOUNDARY]], dtype=np.int32)
        prev_idx = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        next_idx = np.arange(1, len(tokens) + 1, dtype=np.int32)
        ranks = self._pairs.get_indexer(self._pair(tokens[:-1], tokens[1:]))
        stages = self._waves[ranks]
        while (current_stage := stages.min()) < _NO_MERGE:
            left_idx = np.flatnonzero(stages == current_stage)
            if (
                overlapping := np.append(False, next_idx[left_idx[:-1]] == left_idx[1:])
            ).any():
                # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
                pair_idx = np.arange(len(left_idx))
                left_idx = left_idx[
                    (pair_idx - np.maximum.accumulate(pair_idx * ~overlapping)) % 2 == 0
                ]
            right_idx = next_idx[left_idx]
            tokens[left_idx], tokens[right_idx], stages[right_idx] = (
                self._merged[ranks[left_idx]],
                _DELETED,
                _NO_MERGE,
            )
            next_idx[left_idx] = successor_idx = next_idx[right_idx]
            prev_idx[successor_idx] = left_idx
            changed = np.concatenate([left_idx, prev_idx[left_idx]])
            ranks[changed] = new_ranks = self._pairs.get_indexer(
                self._pair(tokens[changed], tokens[next_idx[changed]])
            )
            stages[changed] = self._waves[new_ranks]
        return tokens[1:-1]

    def tokens(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the finalized tokens after each block of symbols, then flush the rest at the end of the stream."""
        buffer = np.empty(0, np.int32)
        for block in blocks:
            buffer = np.concatenate([buffer, block])
            merged = self._merge(buffer)
            starts = np.flatnonzero(
                np.append(merged, BOUNDARY)[: max(len(buffer) - self.lookahead, 0) + 1]
                != _DELETED
            )
            yield merged[starts[:-1]]
            buffer = buffer[starts[-1] :]
        merged = self._merge(buffer)
        yield merged[merged != _DELETED]


class TextDecoder:
    """Incrementally decode token IDs into text.

    A token may end mid-character, so the decoder buffers incomplete UTF-8 sequences. It also tracks whether the
    next token needs a leading separator. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: Mapping[int, bytes], separator: bytes):
        vocabulary = [
            separator + token_bytes[i] if i in token_bytes else b""
            for i in range(max(token_bytes) + 1)
        ]
        self._spellings = pa.array(vocabulary, pa.binary())
        self._separator = separator
        self._unfinished, self._started = b"", False

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the newly completed text. Unknown IDs are skipped."""
        ids = np.asarray(ids, np.int64)
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        if not token_bytes.total_values_length:
            return ""
        new_bytes = token_bytes.buffers()[2][
            (
                0 if self._started else len(self._separator)
            ) : token_bytes.total_values_length
        ]
        data = self._unfinished + new_bytes.to_pybytes()
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished, self._started = data[consumed:], True
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._unfinished, self._started = self._unfinished, b"", False
        return remaining.decode(errors="replace")
