"""Deduplicate passages across documents using super-k-mer partitioning.

A window's *minimiser* is the minimum hash of its short word n-grams. Identical windows share a
minimiser, and adjacent windows usually do. Consecutive windows with the same minimiser are shuffled
to its bucket as a single string of overlapping windows, called a super-k-mer (Deorowicz et al.,
"KMC 2", 2015). Each word is shuffled about three times instead of once per window. Each bucket
unpacks its windows and sorts them by text, so the result is exact.

Two measures limit bucket skew: duplicate super-k-mers are resolved before the shuffle, and windows
with a hot minimiser, detected by sampling, are partitioned by their own hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from duebook.functions.expressions import derive, aliased_columns
from duebook.llm.corpus import attach
from duebook.llm.words import (
    CASE_PRESERVING_TABLE,
    TokenBatch,
    merge_spans,
    mix64,
    ngram_hashes,
    iter_row_chunks,
    run_start_mask,
)
from duebook.operators.grouping import join_lookup
from duebook.sizing import shuffle_partitions
from duebook.sources.scratch import materialize

_MINIMISER_WORDS = 4
_SAMPLE_RATE = 0.01
_MAX_HOT_MINIMISERS = 1_000_000
_BUCKETS_PER_PARTITION = 4
_BUFFER_BYTES = 32 << 20

# Locates a span of words. ``variant`` distinguishes texts that share an id, and is otherwise 0.
_LOCATION_COLUMNS = ("doc_id", "variant", "start", "length")
_LOCATION_SCHEMA = ", ".join(f"{name} long" for name in _LOCATION_COLUMNS)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of word
    positions (``start``, exclusive ``end``), and ``text``, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared verbatim against the original input.
    ``bucket_bytes`` is roughly how much packed text a task sorts at once; it doesn't affect results.

    Null text is treated as empty, and long text is not truncated. Passages repeated only within one
    id are kept, so duplicate rows get the same result. Rows with a null id neither lose words nor
    cause removals elsewhere. An empty corpus returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts, distinct_texts = _with_variants(docs)
    partitioner = _Partitioner.measure(distinct_texts, window, bucket_bytes)
    repeats = materialize(
        distinct_texts.mapInArrow(
            partitioner.parcels, "bucket long, places binary, strings binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda blocks: _find_repeats_in_bucket(blocks, window), _LOCATION_SCHEMA
        )
        .groupBy("doc_id", "variant")
        .agg(
            *aliased_columns(
                repeats="collect_list(struct(start, start + length AS end))"
            )
        )
    )
    return join_lookup(texts, repeats, ["doc_id", "variant"], "left").mapInArrow(
        _remove_repeats,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text string",
    )


def _with_variants(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id``, ``variant`` and ``text`` for all rows and for distinct rows with an id."""
    texts = docs.select(*aliased_columns(doc_id="bigint(doc_id)", variant="0L"), "text")
    duplicate_ids = materialize(texts.groupBy("doc_id").count().where("count > 1"))
    if duplicate_ids.isEmpty():
        return texts, texts.where("doc_id IS NOT NULL")
    with_counts = attach(texts, duplicate_ids, ["doc_id"], "left")
    texts = derive(with_counts, variant="IF(count IS NULL, 0, xxhash64(text))").drop(
        "count"
    )
    distinct_texts = texts.where("variant = 0").union(
        texts.where("variant != 0").distinct()
    )
    return texts, distinct_texts.where("doc_id IS NOT NULL")


@dataclass(frozen=True)
class _Partitioner:
    """Splits texts into super-k-mers and packs them into compressed blocks by bucket."""

    window: int
    buckets: int
    hot_minimisers: np.ndarray

    @classmethod
    def measure(cls, texts: DataFrame, window: int, bucket_bytes: int) -> Self:
        """Derive the bucket count from the corpus size and detect hot minimisers by sampling."""

        def compute_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunk in iter_row_chunks(batches):
                words = TokenBatch(chunk, CASE_PRESERVING_TABLE)
                starts, lengths, keys = super_kmers(
                    words, window, np.zeros(0, np.uint64)
                )
                sizes = words.ends[starts + lengths - 1] - words.starts[starts]
                yield pa.record_batch({"minimiser": keys.view(np.int64), "size": sizes})

        hot_minimisers = (
            texts.sample(_SAMPLE_RATE, seed=0)
            .mapInArrow(compute_sizes, "minimiser long, size long")
            .groupBy("minimiser")
            .agg(*aliased_columns(load=f"sum(size) / {_SAMPLE_RATE}D"))
            .where(f"load > {bucket_bytes // 8}")
            .orderBy(desc("load"))
            .limit(_MAX_HOT_MINIMISERS)
            .toArrow()["minimiser"]
        )
        windows_per_string = (_ngrams_per_window(window) + 1) / 2
        text_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
        packed_bytes = (
            text_bytes * (windows_per_string + window - 1) / windows_per_string
        )
        min_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(texts.sparkSession)
        num_buckets = max(min_buckets, int(packed_bytes // bucket_bytes))
        return cls(
            window, num_buckets, np.sort(hot_minimisers.to_numpy().view(np.uint64))
        )

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer a partition's super-k-mers and emit one block per bucket on each flush."""
        buffer = []
        for rows, texts in iter_row_chunks(batches):
            buffer.append(self._strings(rows, texts))
            if sum(table.nbytes for table in buffer) >= _BUFFER_BYTES:
                yield self._flush(buffer)
        if buffer:
            yield self._flush(buffer)

    def _strings(self, rows: pa.RecordBatch, texts: list[bytes]) -> pa.Table:
        words = TokenBatch(
            [_collapse_whitespace(text) for text in texts], CASE_PRESERVING_TABLE
        )
        starts, lengths, keys = super_kmers(words, self.window, self.hot_minimisers)
        row_indices = words.owners[starts]
        columns = {
            "doc_id": rows["doc_id"].take(row_indices),
            "variant": rows["variant"].take(row_indices),
            "start": starts - words.bounds[row_indices],
            "length": lengths,
            "bucket": self._bucket(keys),
            "string": pa.array(words.spelled(starts, lengths), pa.large_binary()),
        }
        return pa.table(columns)

    def _flush(self, buffer: list[pa.Table]) -> pa.RecordBatch:
        """Drain the buffer into compressed blocks, deduplicating strings on the map side.

        A string also buffered under a lower id is a known duplicate, so only its location is
        shuffled, bucketed by document id.
        """
        table = pa.concat_tables(buffer).combine_chunks()
        buffer.clear()
        locations = _extract_locations(table)
        strings = table["string"].combine_chunks()
        group_ids = strings.dictionary_encode().indices.to_numpy()
        is_duplicate = _has_lower_id(group_ids, locations[0])
        buckets = np.where(
            is_duplicate, self._bucket(locations[0]), table["bucket"].to_numpy()
        )
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
        bucket_rows = [
            order[start:end] for start, end in pairwise([*bucket_starts, len(order)])
        ]
        compress = zstandard.ZstdCompressor().compress

        def pack_strings(indices: np.ndarray) -> bytes:
            values = strings.take(
                pa.array(indices, mask=is_duplicate[indices])
            ).fill_null(b"")
            as_list = pa.LargeListArray.from_arrays([0, len(values)], values)
            return compress(
                pc.binary_join(as_list, pa.scalar(b"\n", values.type))[0].as_buffer()
            )

        columns = {
            "bucket": buckets[order[bucket_starts]],
            "places": pa.array(
                [compress(_pack_locations(locations[:, rows])) for rows in bucket_rows],
                pa.binary(),
            ),
            "strings": pa.array(map(pack_strings, bucket_rows), pa.binary()),
        }
        return pa.record_batch(columns)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys.view(np.uint64)) % self.buckets).view(np.int64)


def super_kmers(
    words: TokenBatch, window: int, hot_minimisers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, word count and partition key of each run of windows sharing a key.

    The key is the window's minimiser, or its own hash if the minimiser is in ``hot_minimisers``,
    which must be sorted.
    """
    starts = words.window_starts(window)
    num_ngrams = _ngrams_per_window(window)
    ngrams = ngram_hashes(words.hashes, window - num_ngrams + 1)
    minimisers = ngrams[: max(len(ngrams) - num_ngrams + 1, 0)].copy()
    for offset in range(1, num_ngrams):
        np.minimum(
            minimisers, ngrams[offset : offset + len(minimisers)], out=minimisers
        )
    keys = minimisers[starts]
    if len(hot_minimisers):
        is_hot = (
            hot_minimisers.take(np.searchsorted(hot_minimisers, keys), mode="clip")
            == keys
        )
        keys[is_hot] = ngram_hashes(words.hashes, window)[starts[is_hot]]
    run_starts = np.flatnonzero(
        run_start_mask(keys) | run_start_mask(words.owners[starts])
    )
    return (
        starts[run_starts],
        np.diff(run_starts, append=len(starts)) + window - 1,
        keys[run_starts],
    )


def _find_repeats_in_bucket(blocks: pa.Table, window: int) -> pa.Table:
    """Locate the bucket's windows that also occur in a document with a lower id."""
    decompress = zstandard.ZstdDecompressor().decompress
    locations = np.hstack(
        [
            _unpack_locations(decompress(packed))
            for packed in blocks["places"].to_pylist()
        ]
    )
    strings = b"\n".join(map(decompress, blocks["strings"].to_pylist())).split(b"\n")
    words = TokenBatch(strings, CASE_PRESERVING_TABLE)

    # Sorting by hash rules out most windows cheaply. The remaining candidates are sorted by text.
    starts = words.window_starts(window)
    starts = starts[_duplicate_mask(ngram_hashes(words.hashes, window)[starts])]
    window_texts = pa.array(words.spelled(starts, window), pa.large_binary())
    group_ids = pc.rank(window_texts, tiebreaker="dense").to_numpy().view(np.int64) - 1
    starts = starts[_has_lower_id(group_ids, locations[0, words.owners[starts]])]

    string_indices = words.owners[starts]
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(string_indices)
    )
    doc_id, variant, start, _ = locations[:, string_indices[run_starts]]
    start = start + starts[run_starts] - words.bounds[string_indices[run_starts]]
    length = np.diff(run_starts, append=len(starts)) + window - 1
    known_duplicates = locations[:, words.counts == 0]
    return pa.table(
        list(np.hstack([[doc_id, variant, start, length], known_duplicates])),
        names=_LOCATION_COLUMNS,
    )


def _remove_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for rows, texts in iter_row_chunks(batches):
        removed_spans = [
            merge_spans((span["start"], span["end"]) for span in repeats or ())
            for repeats in rows["repeats"].to_pylist()
        ]
        columns = {
            "doc_id": rows["doc_id"],
            "n_words": TokenBatch(texts, CASE_PRESERVING_TABLE).counts,
            "n_removed": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
            "removed": pa.array(removed_spans, spans_type),
            "text": pa.array(map(_remove_spans, texts, removed_spans), pa.string()),
        }
        yield pa.record_batch(columns)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return _collapse_whitespace(text)
    words = text.split()
    gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
    return b" ".join(word for (_, start), (end, _) in gaps for word in words[start:end])


def _collapse_whitespace(text: bytes) -> bytes:
    normalized = text.translate(CASE_PRESERVING_TABLE)
    return b" ".join(normalized.split()) if b"  " in normalized else normalized.strip()


def _ngrams_per_window(window: int) -> int:
    return max(window - _MINIMISER_WORDS, 0) + 1


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def _has_lower_id(group_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag entries whose group contains a lower id. Groups are numbered from 0."""
    min_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, ids)
    return ids > min_ids[group_ids]


def _extract_locations(table: pa.Table) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in _LOCATION_COLUMNS])


def _pack_locations(places: np.ndarray) -> bytes:
    """Serialize locations as byte planes with delta-encoded ids to improve compression."""
    delta_encoded = np.vstack([np.diff(places[0], prepend=0), places[1:]])
    return np.ascontiguousarray(delta_encoded.T).view(np.uint8).T.tobytes()


def _unpack_locations(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(packed, np.uint8).reshape(
        8 * len(_LOCATION_COLUMNS), -1
    )
    locations = byte_planes.T.copy().view(np.int64).T
    locations[0] = np.cumsum(locations[0])
    return locations
