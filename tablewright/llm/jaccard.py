"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

Shingles are sorted by ascending document frequency over distinct texts. Two sets can only meet the similarity
threshold if their prefixes in that order share a shingle. Sets with the same prefix and size are grouped, and
groups are joined on their prefix shingles with size and positional filters. The remaining group pairs are expanded
to member pairs, pruned with a bitmap filter (Sandes et al., 2020) and verified.

A shingle that occurs in only one text is "private": it can only lower similarity. Private shingles are therefore
stored only as a count, and a set whose prefix is entirely private, as in most documents, is excluded from the join.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tablewright.functions.numeric import sum_columns
from tablewright.llm.components import connected_components
from tablewright.llm.corpus_counts import (
    DocumentBlocks,
    KeyCounts,
    count_keys,
    lookup_totals,
)
from tablewright.llm.tokens import (
    changes,
    extend,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    chunk_batches,
    places,
    word_hashes,
)
from tablewright.runtime import materialize

ROW_BYTES = 128
BITMAP_WORDS = 4
SET_SCHEMA = "id long, digest binary, size long, private long, shared array<long>, bitmap array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    words, counts = word_hashes(texts)
    # Zero padding after each text stops shingles from spanning texts, and fills out texts shorter than `width`.
    padded = np.zeros(len(words) + len(counts) * width, np.uint64)
    padded[np.arange(len(words)) + counts_to_group_ids(counts) * width] = words
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = extend(
            window_hashes, padded[offset : offset + len(window_hashes)]
        )
    sizes = np.maximum(counts - width + 1, counts > 0)
    shingles = window_hashes[
        np.repeat(counts_to_offsets(counts + width)[:-1], sizes) + places(sizes)
    ]
    for text_shingles in np.split(shingles, counts_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    text_ids = counts_to_group_ids(sizes)
    is_first = changes(shingles) | changes(text_ids)
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(counts))


def _shingle_first_copies(
    block: pa.Table, width: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the rows flagged as a text's first copy by an empty-text marker row, with their shingle sets."""
    keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
    lengths = pc.binary_length(block["text"]).to_numpy()
    index_by_key = {keys[i]: i for i in np.flatnonzero(lengths)}
    first_copies = block.take(
        np.array(
            [index_by_key[keys[i]] for i in np.flatnonzero(lengths == 0)], np.int64
        )
    )
    parts = [
        shingle_sets(batch["text"], width)
        for batch in chunk_batches(first_copies.to_batches())
    ]
    shingles, sizes = map(
        np.concatenate, zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts)
    )
    return first_copies.select(["doc_id", "digest"]), shingles, sizes


def _build_bitmaps(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, as a flat array of 64-bit words.

    Each shingle flips one bit, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    bitmaps = np.zeros(len(counts) * BITMAP_WORDS, np.int64)
    word_idx = (shingles >> 6) % BITMAP_WORDS
    np.bitwise_xor.at(
        bitmaps,
        counts_to_group_ids(counts) * BITMAP_WORDS + word_idx,
        1 << (shingles & 63),
    )
    return bitmaps


def _build_ordered_sets(
    texts: DataFrame, copies: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each distinct text's minimum id, total and private shingle counts, and shared shingles, rarest first."""
    total_bytes = copies.agg(F.sum(col("bytes") + ROW_BYTES)).first()[0] or 0
    # Key collisions only inflate shingle frequencies. That weakens pruning slightly but never drops a match.
    key_bits = max(32, total_bytes.bit_length() + 6)

    def count_shingles(block: pa.Table) -> Iterator[KeyCounts]:
        yield count_keys(_shingle_first_copies(block, width)[1], key_bits)

    def sort_shingles(block: pa.Table, totals: Iterator[np.ndarray]) -> pa.Table:
        first_copies, shingles, sizes = _shingle_first_copies(block, width)
        doc_freq = lookup_totals(next(totals), shingles, key_bits)
        text_ids = counts_to_group_ids(sizes)
        n_shared = np.bincount(text_ids[doc_freq > 1], minlength=len(sizes))
        eligible = 100 * n_shared >= percent * sizes
        mask = (doc_freq > 1) & eligible[text_ids]
        ordered = shingles[mask][
            np.lexsort((shingles[mask], doc_freq[mask], text_ids[mask]))
        ].view(np.int64)
        bitmaps = to_list_array(
            _build_bitmaps(ordered, n_shared[eligible]), BITMAP_WORDS * eligible
        )
        columns = [
            *first_copies.columns,
            sizes,
            sizes - n_shared,
            to_list_array(ordered, n_shared * eligible),
            bitmaps,
        ]
        return pa.table(
            columns, names=["id", "digest", "size", "private", "shared", "bitmap"]
        )

    # Duplicates are partitioned by id like all other rows to avoid skew; each block skips rows without a marker.
    markers = (
        copies.filter("bytes > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), lit("").alias("text"))
    )
    blocks = DocumentBlocks.deal(
        texts.filter(col("text") != "").unionByName(markers), total_bytes
    )
    return blocks.with_counts([key_bits], count_shingles, sort_shingles, SET_SCHEMA)


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in join_keys}
    )


def _passes_size_filter() -> Column:
    return (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join: `copies` per document, `sets` per distinct text, and their prefix `groups`.

    Later intermediate results are smaller than `sets`, so they are coalesced to its partition count, `partitions`.
    """

    copies: DataFrame
    sets: DataFrame
    groups: DataFrame
    percent: int
    partitions: int

    @classmethod
    def of(cls, docs: DataFrame, width: int = 5, percent: int = 75) -> JaccardJoin:
        """Prepare a join matching documents whose sets of `width`-word shingles are at least `percent` similar.

        Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `width` words is one shingle;
        a null or blank text matches nothing. Rows with a null `doc_id` are dropped. Each distinct text is identified
        by its minimum `doc_id`, so different texts that share that id are treated as connected.
        """
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "the similarity must be from 1 to 100 percent, and a shingle must hold a word"
            )
        digest = unhex(sha2("text", 256)).alias("digest")
        texts = docs.select(col("doc_id").cast("long"), digest, "text").dropna(
            subset="doc_id"
        )
        copies = materialize(
            texts.select(
                "doc_id", "digest", octet_length("text").cast("long").alias("bytes")
            )
        )
        prefix_length = expr(f"size - ({percent} * size + 99) DIV 100 + 1")
        prefix = F.slice(
            "shared", 1, greatest(prefix_length - col("private"), lit(0)).cast("int")
        )
        group_key = when(size("shared") > 0, xxhash64("size", prefix))
        sets = materialize(
            _build_ordered_sets(texts, copies, width, percent).withColumn(
                "group", group_key
            )
        )
        grouped_sets = sets.dropna(subset="group").groupBy(
            "group", "size", "private", prefix.alias("prefix")
        )
        n_partitions = max(1, sets.rdd.getNumPartitions())
        groups = materialize(
            grouped_sets.agg(F.min("id").alias("head")).coalesce(n_partitions)
        )
        return cls(copies, sets, groups, percent, n_partitions)

    def membership(self) -> DataFrame:
        """Map the `doc_id` of each non-blank document to the `id` that represents its text in `pairs`."""
        return self.copies.join(self.sets.filter(col("size") > 0), "digest").select(
            "doc_id", "id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as their minimum ids `a` < `b`, with `jaccard` similarity."""
        singletons = self._members().withColumn("component", col("id"))
        return self._verified(self._candidates_between(singletons)).select(
            "a", "b", "jaccard"
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

        Thousands of near-duplicates produce millions of mostly redundant edges. To avoid that, each group is first
        compared with one leader per prefix shingle, which connects such a cluster with a few pairs per member. All
        candidate pairs still in different components are then verified, so the result equals that of the full join.
        """
        leader_edges = self._verified(self._candidates_with_leaders())
        clusters = connected_components(leader_edges, self.partitions).toDF(
            "id", "crowd"
        )
        members = (
            self._members()
            .join(clusters, "id", "left")
            .withColumn("component", coalesce("crowd", "id"))
        )
        new_edges = self._verified(
            self._candidates_between(self._stored(members.drop("crowd")))
        )
        merged = connected_components(
            new_edges.select("component", "other_component").toDF("a", "b"),
            self.partitions,
        )
        text_components = (
            self.sets.join(clusters, "id", "left")
            .withColumn("node", coalesce("crowd", "id"))
            .join(merged, "node", "left")
            .filter(col("size") > 0)
            .select("digest", "size", coalesce("component", "node").alias("component"))
        )
        return self.copies.join(text_components, "digest", "left").select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.partitions))

    def _members(self) -> DataFrame:
        return self.sets.select("group", "id", "size", "private", "bitmap").dropna(
            subset="group"
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Explode groups into one row per prefix shingle.

        `reach` is the largest set size that can still match if no earlier shingle is shared.
        """
        max_match_size = expr(
            f"{100 + self.percent} * (size - private - place) DIV {self.percent} - size"
        )
        exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        return exploded.withColumn("reach", max_match_size).drop("prefix", "place")

    def _candidates_with_leaders(self) -> DataFrame:
        """Pair each member with its group's head and with the leader of each of its prefix shingles.

        A shingle's leader is the group head with the fewest private shingles.
        """
        postings = self._postings(self.groups)
        leader = F.min(struct("private", "head", "size", "reach")).alias("leader")
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(leader, count("*").alias("groups"))
            .filter("groups > 1")
        )
        leaders = self._stored(
            _with_other_prefix(
                shared_shingles.select("shingle", "leader.*").drop("private"), "shingle"
            )
        )
        leader_pairs = (
            postings.join(leaders, "shingle")
            .filter(_passes_size_filter())
            .select("group", "other_head")
        )
        heads = leader_pairs.union(self.groups.select("group", "head")).distinct()
        return (
            self._members()
            .join(heads.toDF("group", "other_id"), "group")
            .select("id", "other_id")
        )

    def _candidates_between(self, members: DataFrame) -> DataFrame:
        """Return member pairs from different components that pass the prefix, size, positional and bitmap filters."""
        component_groups = (
            members.select("group", "component")
            .distinct()
            .join(self.groups.drop("head"), "group")
        )
        postings = self._postings(component_groups).drop("private")
        # The smaller set of a pair must satisfy size <= reach, so only a shorter prefix needs to be indexed.
        indexed = postings.filter(col("size") <= col("reach"))
        size_filter = _passes_size_filter() & (col("other_size") <= col("size"))
        # Join each posting once per component, and expand to its groups only if the best-case bounds pass.
        bounds = indexed.groupBy("shingle", "component").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        group_pairs = (
            postings.join(_with_other_prefix(bounds, "shingle"), "shingle")
            .filter(size_filter & (col("component") != col("other_component")))
            .drop("other_size", "other_reach")
            .join(
                _with_other_prefix(indexed, "shingle"), ["shingle", "other_component"]
            )
            .filter(size_filter)
            .select("group", "component", "other_group", "other_component")
            .distinct()
        )
        hamming_distances = (
            expr(f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])")
            for i in range(BITMAP_WORDS)
        )
        min_difference = sum_columns(
            [col("private"), col("other_private"), *hamming_distances]
        )
        max_scaled_difference = (100 - self.percent) * (col("size") + col("other_size"))
        return (
            group_pairs.join(members, ["group", "component"])
            .join(_with_other_prefix(members), ["other_group", "other_component"])
            .filter((100 + self.percent) * min_difference <= max_scaled_difference)
            .select("id", "other_id", "component", "other_component")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return distinct pairs `a` < `b` that meet the similarity threshold, with `jaccard` and any extra columns."""
        ordered_ids = least("id", "other_id").alias("a"), greatest(
            "id", "other_id"
        ).alias("b")
        pairs = (
            candidates.select(*ordered_ids, *candidates.columns[2:])
            .filter("a < b")
            .dropDuplicates(["a", "b"])
        )
        sets = self.sets.dropna(subset="group").select("id", "size", "shared")
        joined = pairs.join(sets.toDF("b", "b_size", "b_shared"), "b").join(
            sets.toDF("a", "a_size", "a_shared"), "a"
        )
        overlap = size(array_intersect("a_shared", "b_shared")).cast("long")
        total_size = col("a_size") + col("b_size")
        matches = joined.filter(
            (100 + self.percent) * overlap >= self.percent * total_size
        )
        return matches.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("jaccard")
        )
