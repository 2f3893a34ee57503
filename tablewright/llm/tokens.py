"""Cut batches of texts into tokens and hash them, in whole-array steps inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.functions.draws import mix64
from tablewright.runtime import freeze_worker_gc

# Small enough for a piece's working arrays to stay in the processor's cache.
CHUNK_BYTES = 2**19
# 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)

LETTER, DIGIT = 1, 2
ASCII_KINDS = [
    LETTER * chr(code).isalpha() + DIGIT * chr(code).isdigit() for code in range(128)
]
BYTE_KINDS = np.array(ASCII_KINDS + [LETTER] * 128, np.uint8)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices with about `size` bytes of `text`. A text is never cut."""
    freeze_worker_gc()
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 16) // size
        starts = np.flatnonzero(changes(filled))
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, the group of each member."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each member's place in its group."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive groups of these sizes as an array column."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def extend(sequences: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more token each. The empty sequence has the hash 0."""
    return mix64(sequences * GOLDEN_RATIO_64 + tokens)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span, read eight at a time."""
    eights = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    span = np.repeat(longer, further)
    skipped = 8 * (places(further) + 1)
    chunks = (
        eights[starts[span] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[longer] += np.add.reduceat(
        extend(skipped.view(np.uint64), mix64(chunks)), counts_to_offsets(further)[:-1]
    )
    return extend(lengths.view(np.uint64), hashes)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text."""
    data, offsets = utf8_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes of one kind other than 0, none reaching from one text into the next."""
    edges = np.append(changes(kinds), True)
    edges[offsets] = True
    inside = kinds != 0
    return np.flatnonzero(edges[:-1] & inside), np.flatnonzero(edges[1:] & inside) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and how many each text has. Words lie between ASCII white space; A-Z is folded."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    starts, ends = _runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


class Terms(NamedTuple):
    """Runs of letters of any script, and numbers with their inner points and commas, as spans of `data`."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    is_number: np.ndarray
    counts: np.ndarray


def terms(texts: pa.Array, fold_case: bool = True) -> Terms:
    """The terms of all texts, and how many each text has. Case has no bearing on where they are cut."""
    plain = pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " ")
    data, offsets = utf8_bytes(pc.utf8_lower(plain) if fold_case else plain)
    kinds = BYTE_KINDS.take(data)
    between = np.flatnonzero((kinds[:-2] == DIGIT) & (kinds[2:] == DIGIT)) + 1
    in_number = (
        np.isin(data[between], list(b".,"))
        & ~np.isin(between, offsets)
        & ~np.isin(between + 1, offsets)
    )
    kinds[between[in_number]] = DIGIT
    starts, ends = _runs(kinds, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    return Terms(
        data, starts, hash_spans(data, starts, ends), kinds[starts] == DIGIT, counts
    )


def lookup_indices(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The index of each hash among the distinct known ones, or -1."""
    return pc.index_in(hashes, pa.array(known)).fill_null(-1).to_numpy()
