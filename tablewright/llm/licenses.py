"""Detect licenses by sparse TF-IDF cosine similarity to templates and propagate them down the directory tree.

A license can be a one-line header in a long file or an entire file, so each text is matched both in full and at
three passage granularities: sentences, paragraphs, and runs of sentences made mostly of template vocabulary.
Terms used by fewer licenses have a higher IDF. Out-of-vocabulary terms have the highest and only lower similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    max_by,
    min_by,
    size,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.columns import text_or_empty
from tablewright.llm.license_templates import PROPRIETARY, TEMPLATES
from tablewright.llm.tokens import (
    Terms,
    changes,
    lookup_indices,
    counts_to_offsets,
    counts_to_group_ids,
    chunk_batches,
    terms,
)
from tablewright.runtime import materialize

LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_.].*)?$"
# The SPDX value for a license that is present but could not be identified.
UNRECOGNIZED = "NOASSERTION"
MIN_KNOWN_FRACTION = 0.6
# A single shared term is not enough for a match: "Mit." is also a German sentence.
MIN_COMMON_TERMS = 2
TERM_BITS = 32


def _passage_start_masks(
    tokenized: Terms, in_vocab: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one boolean mask per passage granularity, marking the terms that start a passage."""

    def build_start_mask(indices: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(in_vocab) + 1, bool)
        mask[indices] = mask[counts_to_offsets(tokenized.counts)] = True
        return mask[:-1]

    newlines = np.searchsorted(
        tokenized.starts, np.flatnonzero(tokenized.data == ord("\n"))
    )
    periods = np.searchsorted(
        tokenized.starts,
        np.flatnonzero(
            (tokenized.data[:-1] == ord(".")) & (tokenized.data[1:] == ord(" "))
        ),
    )
    sentence_starts = build_start_mask(np.append(newlines, periods))
    sentence_ids = np.cumsum(sentence_starts) - 1
    is_license_like = np.bincount(
        sentence_ids, in_vocab
    ) >= MIN_KNOWN_FRACTION * np.bincount(sentence_ids)
    yield from (
        sentence_starts,
        build_start_mask(newlines[~changes(newlines)]),
        build_start_mask(np.flatnonzero(changes(is_license_like[sentence_ids]))),
        build_start_mask([]),
    )


class LicenseMatcher:
    """Match texts against license templates stored as L2-normalized TF-IDF vectors over the template vocabulary."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        licenses, template_texts = zip(*templates)
        self.licenses = np.array(licenses)
        self.threshold = threshold
        tokenized = terms(pa.array(template_texts))
        self.vocabulary, term_ids = np.unique(tokenized.hashes, return_inverse=True)
        counts = np.zeros((len(self.vocabulary), len(template_texts)))
        np.add.at(counts, (term_ids, counts_to_group_ids(tokenized.counts)), 1)
        doc_freq = sum(
            counts[:, self.licenses == name].any(axis=1) for name in set(licenses)
        )
        # The last entry is shared by all out-of-vocabulary terms.
        self.idf = 1 + np.log((1 + len(set(licenses))) / (1 + np.append(doc_freq, 0)))
        vectors = (
            (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * self.idf[:-1, None]
        )
        self.vectors = vectors / np.linalg.norm(vectors, axis=0)

    def best(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the license and similarity of each text's top-ranked passage that meets the threshold, or nulls."""
        tokenized = terms(texts)
        vocab_size = len(self.vocabulary)
        vocab_ids = lookup_indices(self.vocabulary, tokenized.hashes)
        term_codes = np.where(
            vocab_ids >= 0,
            vocab_ids,
            vocab_size + (tokenized.hashes >> np.uint64(65 - TERM_BITS)).view(np.int64),
        )
        matches = [
            self._matches(term_codes, start_mask)
            for start_mask in _passage_start_masks(tokenized, vocab_ids >= 0)
        ]
        starts, template_ids, similarities, norms = map(np.concatenate, zip(*matches))
        row_ids = (
            np.searchsorted(counts_to_offsets(tokenized.counts), starts, side="right")
            - 1
        )
        # Rank proprietary matches last: "All rights reserved" often appears just before the actual license.
        ranked = np.lexsort(
            (
                template_ids,
                -similarities * norms,
                self.licenses[template_ids] == PROPRIETARY,
                row_ids,
            )
        )
        top_matches = ranked[changes(row_ids[ranked])]
        match_by_row = np.full(len(texts), -1)
        match_by_row[row_ids[top_matches]] = top_matches
        match_indices = pa.array(match_by_row, mask=match_by_row < 0)
        return pa.array(self.licenses[template_ids], pa.string()).take(
            match_indices
        ), pa.array(similarities).take(match_indices)

    def _matches(
        self, term_codes: np.ndarray, start_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start index, nearest template, similarity and norm of each passage that meets the threshold."""
        packed_keys, counts = np.unique(
            (np.cumsum(start_mask) - 1) << TERM_BITS | term_codes, return_counts=True
        )
        passage_ids, term_ids = packed_keys >> TERM_BITS, np.minimum(
            packed_keys & (2**TERM_BITS - 1), len(self.vocabulary)
        )
        weights, in_vocab = (1 + np.log(counts)) * self.idf[term_ids], term_ids < len(
            self.vocabulary
        )
        squared_norms = np.bincount(passage_ids, weights**2)
        # Prune early: the ratio of the in-vocabulary norm to the full norm is an upper bound on cosine similarity.
        is_candidate = (
            np.bincount(passage_ids, in_vocab * weights**2)
            >= self.threshold**2 * squared_norms
        )
        passage_ids, term_ids, weights = (
            values[in_vocab & is_candidate[passage_ids]]
            for values in (passage_ids, term_ids, weights)
        )
        group_starts = np.flatnonzero(changes(passage_ids))
        norms = np.sqrt(squared_norms[passage_ids[group_starts]])
        products = weights[:, None] * self.vectors[term_ids]
        similarities = (np.add.reduceat(products, group_starts) / norms[:, None]).round(
            12
        )
        similarities[
            np.add.reduceat(np.sign(products), group_starts) < MIN_COMMON_TERMS
        ] = 0
        matches = (
            np.flatnonzero(start_mask)[passage_ids[group_starts]],
            similarities.argmax(axis=1),
            similarities.max(axis=1),
            norms,
        )
        return tuple(values[matches[2] >= self.threshold] for values in matches)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Resolve the license of each file, given its `doc_id`, `repository`, `path` and `text`.

    A file uses the license it declares, or else inherits from the nearest enclosing directory with a license file.
    Returns `doc_id`, `repository` and `path`, plus `license`, `similarity`, `origin` (`license_file`, `header` or
    `inherited`) and the `declared_in` path, which are all null if no license applies. A license file that matches
    no template, such as an empty one, is `NOASSERTION` and still overrides licenses in parent directories. If a
    directory has several, the highest similarity is used, with ties broken by path. A null repository is treated
    as its own repository, a null path belongs to the root directory, and duplicate rows are preserved.
    """
    matcher = LicenseMatcher(templates, threshold)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            licenses, similarities = matcher.best(batch["text"])
            yield batch.drop_columns("text").append_column(
                "license", licenses
            ).append_column("similarity", similarities)

    file_keys = files.select("doc_id", "repository", "path")
    matched = files.select(*file_keys.columns, text_or_empty()).mapInArrow(
        match_batches, f"{file_keys.schema.toDDL()}, license string, similarity double"
    )
    path_parts = split(text_or_empty("path"), "/")
    dir_parts = F.filter(
        F.slice(path_parts, 1, size(path_parts) - 1), lambda part: ~part.isin("", ".")
    )
    is_license_file = element_at(path_parts, -1).rlike(LICENSE_FILE)
    declared_license = struct(
        coalesce("license", lit(UNRECOGNIZED)).alias("license"),
        "similarity",
        when(is_license_file, "license_file").otherwise("header").alias("origin"),
        col("path").alias("declared_in"),
    )
    scanned_files = materialize(
        matched.select(
            *file_keys.columns,
            array_prepend(dir_parts, col("repository").cast("string")).alias(
                "directory"
            ),
            when(is_license_file | col("license").isNotNull(), declared_license).alias(
                "own"
            ),
        )
    )
    resolved = scanned_files.join(
        _nearest_license_files(scanned_files), "directory", "left"
    )
    return resolved.withColumn("own", coalesce("own", "inherited")).select(
        *file_keys.columns, "own.*"
    )


def _nearest_license_files(scanned_files: DataFrame) -> DataFrame:
    """Return the `inherited` license per `directory`. Join inputs are materialized so AQE can handle skew."""
    best_match = min_by("own", struct(-coalesce("own.similarity", lit(0.0)), "path"))
    license_files_by_dir = scanned_files.filter(
        col("own.origin") == "license_file"
    ).groupBy(col("directory").alias("ancestor"))
    dir_licenses = materialize(
        license_files_by_dir.agg(
            best_match.withField("origin", lit("inherited")).alias("inherited")
        )
    )
    ancestors = transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    dir_ancestors = (
        scanned_files.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_license = max_by("inherited", size("ancestor")).alias("inherited")
    return materialize(
        dir_ancestors.join(dir_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest_license)
    )
