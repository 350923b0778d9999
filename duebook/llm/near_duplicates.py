"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a small
collection of *half keys*, and every pair of them is the key of one table (Andoni and Indyk, 2006;
Christiani, "Fast locality-sensitive hashing frameworks", 2019). By default 72 minhashes serve 276
tables of six rows, for which standard banding would need 1,656.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one *node* before keys are generated.
2. Each bucket's most representative member becomes its *hub*, and each node is verified against its
   best hub. This connects a cluster of near duplicates with one comparison per member.
3. Where a bucket still spans several components, an exact prefix filter generates candidate pairs
   across those components, which are also verified.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, monotonically_increasing_id, posexplode

from duebook.functions.expressions import derive, aliased_columns
from duebook.llm.corpus import ROW_KEY_EXPR, attach, unnest_document, nest_document
from duebook.llm.set_overlap import (
    exclude_largest_component,
    find_cross_component_pairs,
    build_prefix_index,
    filter_similar_pairs,
    verified,
)
from duebook.llm.words import (
    LOWER_CASE_TABLE,
    TokenBatch,
    mix64,
    ngram_hashes,
    concat_ranges,
    iter_row_chunks,
    sorted_distinct,
)
from duebook.operators.components import connected_components
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.sources.scratch import WorkingTable, materialize, scratch_scope

# Comparison budget for the first cross-component search: a minimum, and a rate per prefix entry.
_FEW_COMPARISONS = 500_000
_COMPARISONS_PER_ENTRY = 4
# Replicate a hub's shingle set once per roughly this many nodes, so no cluster skews one task.
_NODES_PER_REPLICA = 32


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is a single shingle.
        min_percent: Minimum Jaccard similarity for two shingle sets to match, in percent.
        half_keys: Number of half keys per document. Each pair of them forms a table key.
        half_key_rows: Number of minhashes per half key.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 24
    half_key_rows: int = 3

    def __post_init__(self):
        if min(self.shingle_words, self.half_key_rows, self.half_keys - 1) < 1:
            raise ValueError(
                "Shingles and half keys cannot be empty, and a key takes two halves."
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100.")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no table key.

        With the default settings it is 9e-7 at a similarity of 0.8.
        """
        p_match = similarity**self.half_key_rows
        return (1 - p_match) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * p_match
        )


DEFAULT_LSH_CONFIG = LshConfig()


def near_duplicate_components(
    docs: DataFrame, config: LshConfig = DEFAULT_LSH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. ``component_id`` is the minimum id
    in the connected component, and the document with that id is ``kept``. Every match is verified
    on the full sets of 64-bit shingle hashes.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing,
    is kept and has no component. Duplicate rows get the same result; different texts with the same
    id are evaluated separately. Texts are never truncated. An empty corpus returns no rows, and
    other columns are ignored.
    """
    return _label_rows(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: LshConfig = DEFAULT_LSH_CONFIG
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, with all their columns.

    Rows with the same id and text are deduplicated to one row.
    """
    duplicates = materialize(
        _label_rows(docs, config)
        .groupBy("row_key")
        .agg(*aliased_columns(kept="every(kept)", copies="count(*)"))
        .where("NOT kept OR copies > 1")
    )
    labelled = attach(
        nest_document(docs, row_key=ROW_KEY_EXPR), duplicates, ["row_key"], "left"
    )
    deduped = labelled.where("kept IS NULL")
    if not duplicates.where("kept").isEmpty():
        deduped = deduped.unionByName(
            labelled.where("kept").dropDuplicates(["row_key"])
        )
    return unnest_document(deduped)


def _label_rows(docs: DataFrame, config: LshConfig) -> DataFrame:
    texts = docs.select(*aliased_columns(row_key=ROW_KEY_EXPR), "text")
    signatures = materialize(_compute_signatures(texts, config))
    min_ids_table = WorkingTable()
    with scratch_scope():
        # Materialize so that the generated node ids are stable across later reads and retries.
        nodes = materialize(
            signatures.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *aliased_columns(
                    row_key="min(row_key)", halves="first(halves)", copies="count(*)"
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        min_ids = min_ids_table.replace(
            _get_min_doc_ids(nodes, _find_components(nodes, texts, config))
        )
    labelled = join_lookup(signatures.drop("halves"), min_ids, ["digest"], "left")
    return labelled.select(
        "row_key",
        *aliased_columns(
            doc_id="row_key.id",
            n_shingles="n_shingles",
            component_id="coalesce(least_id, row_key.id)",
            kept="coalesce(least_id = row_key.id, true)",
        ),
    )


def _get_min_doc_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest`` and its component's ``least_id`` for nodes with duplicates or edges."""
    members = materialize(
        nodes.join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select(
            "digest",
            "row_key.id",
            *aliased_columns(component="coalesce(component, node)"),
        )
    )
    min_ids = materialize(
        members.groupBy("component").agg(*aliased_columns(least_id="min(id)"))
    )
    return join_lookup(members, min_ids, ["component"]).select("digest", "least_id")


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: LshConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for nodes connected to at least one other node."""
    node_hubs = materialize(_find_bucket_hubs(nodes))
    candidates = nodes.select("node", "row_key").join(
        _select_best_hubs(node_hubs), "node"
    )
    sets = materialize(
        _build_shingle_sets(
            attach(texts, materialize(candidates), ["row_key"], "inner"), config
        )
    )
    edges = _link_to_hubs(sets, config.min_percent)
    components = materialize(connected_components(edges).drop("size"))
    unresolved = attach(
        sets,
        materialize(_find_unresolved_nodes(node_hubs, components)),
        ["node"],
        "inner",
    )
    return _merge_similar_components(
        materialize(unresolved), components, config.min_percent
    )


def _select_best_hubs(node_hubs: DataFrame) -> DataFrame:
    """Return each ``node`` with its most representative ``hub`` and a join salt, ``replica``.

    A node that is the hub of other nodes also gets its own number of ``replicas``.
    """
    best_hubs = materialize(
        node_hubs.groupBy("node").agg(*aliased_columns(hub="max(hub).node"))
    )
    replicas_expr = f"int(ceil(count(*) / {_NODES_PER_REPLICA}))"
    replica_counts = materialize(
        best_hubs.where("node != hub")
        .groupBy("hub")
        .agg(*aliased_columns(replicas=replicas_expr))
    )
    return (
        join_lookup(best_hubs, replica_counts, ["hub"], "left")
        .select("node", "hub", *aliased_columns(replica="pmod(hash(node), replicas)"))
        .join(replica_counts.withColumnRenamed("hub", "node"), "node", "left")
    )


def _link_to_hubs(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the similar node-hub pairs. Each set carries its hub id, so one join is enough."""
    members = sets.select(
        "replica", *aliased_columns(a="node", b="hub", set_a="shingles")
    ).where("a != b")
    hubs = sets.select(
        *aliased_columns(
            b="node", set_b="shingles", replica="explode(sequence(0, replicas - 1))"
        )
    )
    return filter_similar_pairs(members.join(hubs, ["b", "replica"]), min_percent)


def _merge_similar_components(
    sets: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Merge components that are connected by a pair of similar shingle sets.

    While the candidate pairs exceed the comparison budget, a random sample is verified and the
    budget doubles. This connects most members of a sparse cluster, leaving few pairs for the final
    exhaustive search.
    """
    entries = materialize(build_prefix_index(sets, min_percent))
    budget = max(_FEW_COMPARISONS, _COMPARISONS_PER_ENTRY * entries.count())
    sample_divisor = math.inf
    while sample_divisor > 1:
        probes = materialize(exclude_largest_component(entries))
        if not (comparisons := probes.selectExpr("sum(holders)").first()[0]):
            break
        sample_divisor = math.ceil(comparisons / budget)
        budget = 2 * budget
        pairs = materialize(
            find_cross_component_pairs(entries, probes, min_percent, sample_divisor)
        )
        edges = materialize(verified(pairs, sets, min_percent))
        if not edges.isEmpty():
            components = materialize(
                connected_components(edges.union(components)).drop("size")
            )
            entries = _with_component(entries.drop("component"), components)
            entries = materialize(entries) if sample_divisor > 1 else entries
    return components


def _find_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with the ``hub`` of each such bucket.

    Two nodes share a table key only if they share both its halves, so half keys that occur once
    are dropped before pairing. The hub is the member with the highest ``typicality``, the summed
    frequency of its shared half keys.
    """
    halves = nodes.select("node", explode("halves").alias("half"))
    shared_halves = materialize(
        SkewAwareGrouping.measure(halves, "half")
        .with_aggregates(halves, holders="count(*)")
        .where("holders > 1")
        .groupBy("node")
        .agg(
            *aliased_columns(
                halves="sort_array(collect_list(half))", typicality="sum(holders)"
            )
        )
        .where("size(halves) > 1")
    )
    entries = (
        shared_halves.select("*", posexplode("halves").alias("position", "first"))
        .transform(derive, second="explode(slice(halves, position + 2, size(halves)))")
        .select("node", "typicality", *aliased_columns(key="xxhash64(first, second)"))
    )
    return (
        SkewAwareGrouping.measure(entries, "key")
        .with_aggregates(
            entries, hub="max(struct(typicality, node))", members="count(*)"
        )
        .where("members > 1")
        .select("node", "hub")
        .distinct()
    )


def _find_unresolved_nodes(node_hubs: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that share a hub with another component."""
    labelled = _with_component(derive(node_hubs, hub="hub.node"), components)
    hubs = labelled.groupBy("hub").agg(
        *aliased_columns(is_split="min(component) != max(component)")
    )
    split_hubs = materialize(hubs.where("is_split"))
    return (
        attach(labelled, split_hubs, ["hub"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return derive(
        rows.join(components, "node", "left"), component="coalesce(component, node)"
    )


def _compute_signatures(texts: DataFrame, config: LshConfig) -> DataFrame:
    """Compute each row's shingle count, half keys and set ``digest`` (null if no id or words)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_row_chunks(batches):
            sets = shingle_hashes(chunk, config.shingle_words)
            digests = [
                (
                    xxhash.xxh3_128_digest(shingles)
                    if len(shingles) and doc_id.is_valid
                    else None
                )
                for shingles, doc_id in zip(
                    sets, rows["row_key"].field("id"), strict=True
                )
            ]
            columns = {
                "row_key": rows["row_key"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "halves": pa.array(list(half_keys(sets, config)), pa.list_(pa.int64())),
            }
            yield pa.record_batch(columns)

    key_type = dict(texts.dtypes)["row_key"]
    schema = f"row_key {key_type}, n_shingles long, digest binary, halves array<long>"
    return texts.mapInArrow(hash_batches, schema)


def _build_shingle_sets(texts: DataFrame, config: LshConfig) -> DataFrame:
    """Deduplicate by ``row_key``, then replace that key and the text with ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_row_chunks(batches):
            sets = [
                hashes.view(np.int64)
                for hashes in shingle_hashes(chunk, config.shingle_words)
            ]
            shingles = pa.array(sets, pa.list_(pa.int64()))
            yield rows.drop_columns("text").append_column("shingles", shingles)

    # If the join with the nodes shuffled the texts, they are already partitioned by this key.
    deduped = texts.dropDuplicates(["row_key"]).drop("row_key")
    passthrough_ddl = deduped.drop("text").schema.toDDL()
    return deduped.mapInArrow(
        shingle_batches, f"{passthrough_ddl}, shingles array<long>"
    )


def shingle_hashes(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenBatch(texts, LOWER_CASE_TABLE)
    # Zero-pad each text so that one with fewer than ``length`` words still forms one shingle.
    starts = words.bounds[:-1] + np.arange(len(texts)) * length
    padded = np.zeros(len(words.hashes) + len(texts) * length, np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    shingles = ngram_hashes(padded, length)
    ends = starts + np.maximum(words.counts - length + 1, words.counts > 0)
    return [
        sorted_distinct(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def half_keys(sets: Sequence[np.ndarray], config: LshConfig) -> np.ndarray:
    """Return one row of half keys per set. Each key hashes its position and its own minhashes."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    elements = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
    seeds = mix64(
        np.arange(1, config.half_keys * config.half_key_rows + 1, dtype=np.uint64)
    )
    multipliers = (seeds.astype(np.uint32) | 1).reshape(config.half_keys, -1)
    keys = np.zeros((len(sets), config.half_keys), np.uint64)
    for position, key_multipliers in enumerate(multipliers):
        key = np.full(len(starts), position, np.uint64)
        for multiplier in key_multipliers:
            key = mix64(key) + np.minimum.reduceat(elements * multiplier, starts)
        keys[sizes > 0, position] = key
    return keys.view(np.int64)
