"""Splitting and hashing the words of many texts at once, inside a task.

Texts stay UTF-8 bytes and words stay offsets into them, so no Python object is made per word.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

# A task works on about this much text at a time, so that its arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """A table for ``bytes.translate`` that turns separators into spaces, and perhaps A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


CASE_PRESERVING_TABLE = build_translation_table(WHITE_SPACE, lower_case=False)
LOWER_CASE_TABLE = build_translation_table(WHITE_SPACE, lower_case=True)


class TokenBatch:
    """The words of several texts, numbered consecutively.

    Attributes:
        data: The translated texts, with spaces around each.
        starts, ends: Where each word lies in ``data``.
        offsets: Where each text starts in ``data``.
        bounds: Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
        counts: The number of words of each text.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        inside = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, over all of its bytes."""
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        head = eight_bytes_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head + lengths.view(np.uint64) * _MULTIPLIER)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _SHORT_WORD_BYTES, 8):
            left = lengths[longer] - done
            part = (
                eight_bytes_at[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ part)
            longer = longer[left > 8]
        hashes[longer] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(longer)), np.uint64
        )
        return hashes

    def spelled(self, first: np.ndarray, length: np.ndarray | int = 1) -> list[bytes]:
        """The translated text of runs of ``length`` words, with the spaces between the words."""
        starts = self.starts[first].tolist()
        ends = self.ends[first + length - 1].tolist()
        return [self.data[start:end] for start, end in zip(starts, ends, strict=True)]

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` consecutive words of one text start."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, with the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined += hashes[offset : offset + len(combined)]
        combined *= _MULTIPLIER
    return combined


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on hashes."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open spans in order, with those that overlap or touch joined."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of whole texts of about ``size`` bytes, each with its rows. A null text is empty."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    lengths = pc.binary_length(encoded).to_numpy()
    cuts = np.flatnonzero(
        run_start_mask((np.cumsum(lengths) - lengths) // size)
    ).tolist()
    for start, end in pairwise([*cuts, len(texts)]):
        yield slice(start, end), encoded[start:end].to_pylist()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows of a partition in chunks, each with the bytes of its ``text`` column."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            yield batch[rows], texts
