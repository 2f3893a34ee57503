"""Train a word n-gram model, represented as a weighted backoff automaton, and score every document with it.

States are histories seen in training, and arcs are n-grams weighted by their smoothed log probability. If a state
has no arc for the next word, its failure arc drops the oldest word of the history and applies the backoff weight
(Allauzen et al., 2003). The model is not pruned, so it grows with the corpus and is never collected on one machine:
each block of documents fetches the counts of its own n-grams and builds only the part it can reach.

The model uses two-stage smoothing (Zhai and Lafferty, 2002), which requires only those counts:

    P(w | h) = (1 - share) * (c(hw) + prior * P(w | h')) / (c(h) + prior) + share * P(w | h')

where h' is the backoff history. For unigrams P(w) = c(w) / (N + 1), and out-of-vocabulary words get 1 / (N + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10, octet_length

from tablewright.llm.columns import text_or_empty
from tablewright.llm.corpus_counts import (
    DocumentBlocks,
    KeyCounts,
    count_keys,
    lookup_totals,
)
from tablewright.llm.tokens import (
    extend,
    counts_to_offsets,
    chunk_batches,
    places,
    word_hashes,
)
from tablewright.runtime import materialize

# End-of-text token, which also serves as the history for the first word of the next text.
END_TOKEN = np.uint64(1)
ROOT_STATE = 0
# Bit widths of the hash keys used to count unigrams and higher-order n-grams.
WORD_BITS, NGRAM_BITS = 63, 56
LANE_TOKENS = 128
ROW_BYTES = 16


def _key_bits(length: int) -> int:
    return WORD_BITS if length < 2 else NGRAM_BITS


@dataclass(frozen=True)
class TokenStream:
    """A block's concatenated texts, each terminated by `end`, encoded as indices into a `vocabulary` of hashes."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> TokenStream:
        """Tokenize the `text` column of a block, which must have at least one row."""
        parts = [
            word_hashes(batch["text"]) for batch in chunk_batches(block.to_batches())
        ]
        tokens = pa.chunked_array(
            [
                np.insert(words, counts_to_offsets(counts)[1:], END_TOKEN)
                for words, counts in parts
            ]
        )
        encoded = tokens.dictionary_encode().combine_chunks()
        lengths = np.concatenate([counts + 1 for _, counts in parts])
        return cls(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), lengths)

    @property
    def end(self) -> int:
        """The vocabulary index of the end token."""
        return self.words[-1]

    def ends_ngram(self, length: int) -> np.ndarray:
        """Return a mask of tokens that end an n-gram of `length` starting no earlier than the previous end token."""
        return places(self.lengths) >= length - 2

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token `values` for each text."""
        return np.add.reduceat(values, counts_to_offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton with log10 weights and one failure arc per state.

    Arcs are sorted by ascending label, computed as state * `n_words` + word.
    """

    order: int
    n_words: int
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, words: np.ndarray, end_id: int) -> np.ndarray:
        """Return the log probability of each word given the preceding words.

        The stream is split into lanes that are vectorized together. A state depends only on the last `order - 1`
        words, so overlapping the lanes by that many words gives the same result as a sequential scan.
        """
        overlap = self.order - 1
        n_lanes = math.ceil(len(words) / LANE_TOKENS)
        padded = np.pad(
            words, (overlap, n_lanes * LANE_TOKENS - len(words)), constant_values=end_id
        )
        states = np.full(n_lanes, ROOT_STATE)
        scores = np.zeros((overlap + LANE_TOKENS, n_lanes))
        for step, step_scores in enumerate(scores):
            pending = np.arange(n_lanes)
            while len(pending):
                state = states[pending]
                label = state * self.n_words + padded[pending * LANE_TOKENS + step]
                # Sort the search keys so the labels are accessed sequentially.
                sort_idx = np.argsort(label)
                pending = pending[sort_idx]
                state = state[sort_idx]
                label = label[sort_idx]
                arc = np.searchsorted(self.labels, label)
                has_arc = self.labels[arc] == label
                step_scores[pending] += np.where(
                    has_arc, self.weights[arc], self.failure_weights[state]
                )
                states[pending] = np.where(
                    has_arc, self.targets[arc], self.failure_targets[state]
                )
                # The root's failure arc consumes out-of-vocabulary words.
                pending = pending[~has_arc & (state != ROOT_STATE)]
        return scores[overlap:].T.ravel()[: len(words)]


def build_automaton(
    stream: TokenStream,
    totals: Iterator[np.ndarray],
    order: int,
    prior: float,
    share: float,
) -> tuple[Automaton, int, np.ndarray]:
    """Return the part of the automaton reachable from `stream`, the training token count, and per-word counts.

    States are numbered in order of history length, which keeps the labels sorted across all n-gram lengths.
    """
    n_words = len(stream.vocabulary)
    start_state = 1 + stream.end if order > 1 else ROOT_STATE
    # For histories of the current length: the id of the one ending at each token, and the first one's state number.
    history_ids = np.zeros(len(stream.words), np.int64)
    state_offset = ROOT_STATE
    hashes = np.zeros(1, np.uint64)
    counts = next(totals)
    probs = np.zeros(1)
    backoff_states = np.array([ROOT_STATE])
    train_tokens = int(counts[0])
    arcs = []
    failure_arcs = []
    for length in range(1, order + 1):
        count_weights = (
            (1 - share) / (counts + prior) if length > 1 else 1 / (counts + 1)
        )
        backoff_weights = share + prior * count_weights if length > 1 else count_weights
        failure_arcs.append(
            (np.log10(backoff_weights), backoff_states.astype(np.int32))
        )

        valid = stream.ends_ngram(length)
        labels, ngram_ids = np.unique(
            (np.roll(history_ids, 1) * n_words + stream.words)[valid],
            return_inverse=True,
        )
        history, word = (part.astype(np.int32) for part in np.divmod(labels, n_words))
        suffix = np.empty(len(labels), np.int32)
        suffix[ngram_ids], history_ids[valid] = history_ids[valid], ngram_ids
        next_offset = state_offset + len(counts)
        hashes = extend(hashes[history], stream.vocabulary[word])
        counts = lookup_totals(next(totals), hashes, _key_bits(length))
        probs = (
            count_weights[history] * counts + backoff_weights[history] * probs[suffix]
        )
        if length == 1:
            word_counts = counts

        backoff_states = state_offset + suffix
        seen = counts > 0
        targets = (
            next_offset + np.arange(len(labels), dtype=np.int32)
            if length < order
            else backoff_states
        )
        targets = np.where(word == stream.end, np.int32(start_state), targets)
        arcs.append(
            (
                state_offset * n_words + labels[seen],
                np.log10(probs[seen]),
                targets[seen],
            )
        )
        state_offset = next_offset
    # Append a sentinel arc that matches no label, so searchsorted always returns an in-bounds index.
    arcs.append(([np.iinfo(np.int64).max], [0.0], np.int32([ROOT_STATE])))
    arrays = map(np.concatenate, (*zip(*arcs), *zip(*failure_arcs)))
    return Automaton(order, n_words, *arrays), train_tokens, word_counts


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 20.0,
    share: float = 0.5,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended; a null or empty text has
    only that token. Each row is counted and scored separately, even if its `doc_id` is null or duplicated.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under an add-one unigram model), `score` (under the automaton) and its `perplexity`.
    Both scores are 0 if there are no training rows.
    """
    if order < 1 or prior <= 0 or not 0 <= share <= 1:
        raise ValueError(
            "the order and the prior must be positive, and the share from 0 to 1"
        )
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    df = docs.select(col("doc_id").cast("long"), is_held_out, text_or_empty())

    def get_train_mask(block: pa.Table, stream: TokenStream) -> np.ndarray:
        return np.repeat(~block["held_out"].to_numpy(), stream.lengths)

    def count_ngrams(block: pa.Table) -> Iterator[KeyCounts]:
        stream = TokenStream.of(block)
        train_mask = get_train_mask(block, stream)
        ngrams = np.zeros(len(stream.words), np.uint64)
        yield np.zeros(1, np.int64), train_mask.sum(keepdims=True)
        for length in range(1, order + 1):
            ngrams = extend(np.roll(ngrams, 1), stream.vocabulary[stream.words])
            valid = stream.ends_ngram(length)
            yield count_keys(ngrams[valid], _key_bits(length), train_mask[valid])

    def score_block(block: pa.Table, totals: Iterator[np.ndarray]) -> pa.Table:
        stream = TokenStream.of(block)
        automaton, train_tokens, word_counts = build_automaton(
            stream, totals, order, prior, share
        )
        counts = word_counts[stream.words]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": stream.lengths,
                "n_known": stream.sums(np.sign(counts)),
                "train_tokens": np.full(len(block), train_tokens),
                "score": stream.sums(automaton.traverse(stream.words, stream.end)),
                "log_counts": stream.sums(np.log10(counts + 1)),
                # Each training occurrence of a word contributes 1 / count, so this column sums to the vocabulary size.
                "vocabulary": stream.sums(
                    get_train_mask(block, stream) / np.maximum(counts, 1)
                ),
            }
        )

    base_schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long"
    )
    blocks = DocumentBlocks.deal(
        df, df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    schema = f"{base_schema}, score double, log_counts double, vocabulary double"
    scored = materialize(
        blocks.with_counts(
            list(map(_key_bits, range(order + 1))), count_ngrams, score_block, schema
        )
    )
    vocab_size = round(scored.agg(F.sum("vocabulary")).first()[0] or 0)
    base_score = col("log_counts") - col("n_tokens") * log10(
        col("train_tokens") + vocab_size + 1
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored.select(
        *scored.columns[:5],
        base_score.alias("base_score"),
        "score",
        perplexity.alias("perplexity"),
    )
