"""Audit replicas of an archive with Merkle trees.

The leaves are record digests, and each node hashes its children in order. Records roll up into offset ranges,
then wider ranges, files, hash buckets and finally a single root, which limits each node to a few thousand children.
Replicas with matching roots are byte-identical. Otherwise the audit descends level by level, comparing only the
children of mismatched nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.operators.joins import LookupTable
from tablewright.runtime import materialize

FILE_BUCKETS = 4096
LEAF_VALUES = ("digest", "length", "record_id", "url")


@dataclass(frozen=True)
class MerkleTrees:
    """One tree per replica, stored as `levels` from root to leaf. The first d + 1 `keys` identify a node at depth d."""

    replicas: Sequence[str]
    keys: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def of(
        cls,
        replicas: Mapping[str, DataFrame],
        range_bytes: Sequence[int] = (2**23, 2**17),
    ) -> MerkleTrees:
        """Build a tree from each named replica's `read_archive` output, with `range_bytes` as offset range widths."""
        key_exprs = {
            "root": lit(0),
            "bucket": pmod(xxhash64("file"), lit(FILE_BUCKETS)),
            "file": col("file"),
            **{
                f"range_{width}": expr(f"offset DIV {width}")
                for width in sorted(range_bytes, reverse=True)
            },
            "offset": col("offset"),
        }
        keys = list(key_exprs)
        leaf_dfs = (
            records_df.select(
                lit(name).alias("replica"),
                *[key_exprs[key].alias(key) for key in keys],
                *LEAF_VALUES,
            )
            for name, records_df in replicas.items()
        )
        levels = [materialize(reduce(DataFrame.union, leaf_dfs))]
        for depth in range(len(keys) - 1, 0, -1):
            children = to_json(sort_array(collect_set(struct(keys[depth], "digest"))))
            nodes_df = (
                levels[0]
                .groupBy("replica", *keys[:depth])
                .agg(sha2(children, 256).alias("digest"))
            )
            levels.insert(0, materialize(nodes_df))
        return cls(list(replicas), keys, levels)

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root digest, or None for an empty replica."""
        return dict.fromkeys(self.replicas) | dict(
            self.levels[0].select("replica", "digest").collect()
        )

    def mismatches(self) -> Iterator[DataFrame]:
        """Yield, for each level, the nodes that are missing or differ in any replica, with per-replica `copies`."""
        parents = None
        for depth, level_df in enumerate(self.levels):
            keys = self.keys[: depth + 1]
            values = struct(*[name for name in LEAF_VALUES if name in level_df.columns])
            if parents is not None:
                level_df = (
                    parents.attach(level_df).filter("differs")
                    if parents.size
                    else level_df.limit(0)
                )
            nodes_df = level_df.groupBy(*keys).agg(
                collect_set(struct("replica", values.alias("node"))).alias("copies")
            )
            digests = col("copies.node.digest")
            has_missing_copy = size(digests) < len(self.replicas)
            mismatched_df = nodes_df.filter(
                has_missing_copy | (array_min(digests) < array_max(digests))
            )
            yield mismatched_df
            if depth + 1 < len(self.levels):
                parents = LookupTable.measure(
                    mismatched_df.select(*keys, lit(True).alias("differs")), keys
                )

    def locate_damage(self, trusted_replica: str) -> DataFrame:
        """Find records that differ from the trusted replica. Returns no rows if all replicas match or all are empty.

        Each row has `replica`, `file`, `offset` and `problem`. The problem is `altered` or `missing` for a trusted
        record, reported with its `length`, `record_id` and `url`, or `unexpected` for data at an offset where no
        trusted record starts. A moved record is missing at one offset and unexpected at another. Duplicate rows
        count once.
        """
        if trusted_replica not in self.replicas:
            raise ValueError(f"{trusted_replica!r} is not among the replicas")
        *_, leaves_df = self.mismatches()
        expected, actual = (
            array_min(
                F.filter("copies", lambda copy: copy["replica"] == replica)["node"]
            )
            for replica in (lit(trusted_replica), col("replica"))
        )
        problem = (
            when(actual.isNull(), "missing")
            .when(expected.isNull(), "unexpected")
            .otherwise("altered")
        )
        return (
            leaves_df.withColumn("replica", explode(lit(list(self.replicas))))
            .filter(~actual["digest"].eqNullSafe(expected["digest"]))
            .select(
                "replica",
                "file",
                "offset",
                problem.alias("problem"),
                *[
                    coalesce(expected, actual)[name].alias(name)
                    for name in LEAF_VALUES[1:]
                ],
                expected["digest"].alias("expected_sha256"),
                actual["digest"].alias("found_sha256"),
            )
        )
