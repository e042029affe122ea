"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the whole corpus.

In Chinese restaurant process terms, each context word is a *restaurant* whose customers are the tokens that follow
it. Each table adds one customer to a shared parent restaurant, the *root*, whose tables draw from a uniform base
distribution over the vocabulary plus one out-of-vocabulary class. With c customers, t tables, discount d and
strength s, the predictive probability for context u is

    P(w | u) = (c[u, w] - d * t[u, w] + (s + d * t[u]) * P(w | parent)) / (s + c[u])

The model is partitioned into two kinds of shards, whose number grows with the corpus. *Pair shards* store word pair
(bigram) counts, partitioned by pair hash so that a frequent context is spread across all shards. *Word shards* store
the root and the per-context totals. Each text chunk pre-aggregates its token counts, sends each distinct word and
pair to its shard once, and later receives the model statistics in the same order.

A Gibbs sweep has two phases. Given one gamma variate per restaurant and a sample of the root distribution, the table
counts of all pairs are independent, so the pair shards resample them in parallel. The word shards then resample the
root's table counts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from postwharf.llm.arrays import factorize, splitmix64, row_sums, stable_argsort
from postwharf.llm.frames import workspace
from postwharf.llm.parcels import (
    PartitionMessages,
    cogroup_by_partition,
    scatter,
    map_messages,
    make_local_message,
    build_message_schema,
    hash_to_shard,
)
from postwharf.llm.seating import sample_gamma, sample_table_counts
from postwharf.llm.words import get_passthrough_columns, build_word_chunks
from postwharf.sources.scratch import ScratchSpace, materialize

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_COUNT_TOTALS_SCHEMA = "n_tokens long, n_types long, n_once long, n_twice long"

# Counting pairs is the largest shuffle. Running it in waves reduces peak disk usage.
_NUM_WAVES = 2


@dataclass(frozen=True)
class _ModelParams:
    """Scalar model parameters needed by every task."""

    tokens: int
    types: int
    word_shards: int
    pair_shards: int
    discount: float
    root_discount: float
    strength: float
    seed: int

    def keys(self, hashes: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        """Derive deterministic RNG keys for the given sweep and random stream."""
        return hashes ^ np.random.SeedSequence(
            [self.seed, sweep, stream_id]
        ).generate_state(1, np.uint64)


@dataclass(frozen=True)
class _RootState:
    """Total customer and table counts of the root restaurant after a sweep."""

    sweep: int
    customers: int
    tables: int

    def mass(
        self, model: _ModelParams, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each word's unnormalized root probability. The normalizer is ``model.strength + self.customers``."""
        base_mass = (model.strength + model.root_discount * self.tables) / (
            model.types + 1
        )
        return customers - model.root_discount * tables + base_mass


def score_texts(
    documents_df: DataFrame,
    is_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    burn_in: int = 2,
    samples: int = 3,
    strength: float = 1.0,
    seed: int = 0,
    shard_size: int = 1_500_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns one row per input row: the ID, ``trained_on``, ``n_tokens`` (words plus one end-of-text token), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one
    smoothing), ``score`` (log10 probability under the model) and ``perplexity``. Token probabilities are averaged over
    ``samples`` Gibbs samples taken after ``burn_in`` sweeps, starting from one table per word type in each restaurant.
    Discounts are estimated from the counts of counts.

    Null text is treated as empty and has only the end-of-text token. A null ``is_training`` is treated as false.
    Duplicate rows are each counted and scored, and IDs are only passed through. With no training rows all scores are
    0, and empty input gives an empty result. ``shard_size``, the number of entries per shard, bounds task memory and
    does not affect the result.
    """
    if samples < 1 or burn_in < 0 or strength <= 0:
        raise ValueError(
            "samples and strength must be positive, and burn_in must not be negative."
        )
    passthrough = col(id_column).alias("id"), coalesce(is_training, lit(False)).alias(
        "trained_on"
    )
    spark = documents_df.sparkSession
    with workspace(spark) as outer_scratch:
        chunks_df = outer_scratch.keep(
            build_word_chunks(documents_df, text_column, *passthrough)
        )
        word_shards, pair_shards = (
            math.ceil(n / shard_size)
            for n in _sum_columns(chunks_df, "n_words", "n_tokens")
        )
        # Release the shard data as soon as the lookups are materialized.
        with ScratchSpace(spark) as scratch:
            words_df = scratch.keep(_word_counts(chunks_df, word_shards))
            wave_dfs = (
                scratch.keep(_count_pairs(chunks_df, pair_shards, wave))
                for wave in range(_NUM_WAVES)
            )
            pairs_df = reduce(DataFrame.union, wave_dfs)
            num_tokens, vocab_size, *rare_word_counts = _sum_columns(
                words_df, "n_tokens", "n_types", "n_once", "n_twice"
            )
            discount = _estimate_discount(*_sum_columns(pairs_df, "n_once", "n_twice"))
            model = _ModelParams(
                num_tokens,
                vocab_size,
                word_shards,
                pair_shards,
                discount,
                _estimate_discount(*rare_word_counts),
                strength,
                seed,
            )
            roots, state_dfs = zip(
                *_run_gibbs_sampler(
                    words_df, pairs_df, model, burn_in + samples, scratch
                )[burn_in:]
            )
            word_stats_df = outer_scratch.keep(
                _lookup_word_stats(words_df, state_dfs[1:])
            )
            pair_stats_df = outer_scratch.keep(
                _lookup_pair_stats(pairs_df, model, roots[:-1], state_dfs[:-1])
            )
        schema = StructType(
            [
                *documents_df.select(*passthrough).schema.toNullable(),
                *StructType.fromDDL(_SCORES_SCHEMA),
            ]
        )
        scores_df = materialize(
            cogroup_by_partition(
                partial(_score_chunk, model, roots[1:]),
                schema,
                chunks_df,
                word_stats_df,
                pair_stats_df,
            )
        )
    return scores_df.select(
        col("id").alias(id_column),
        "trained_on",
        "n_tokens",
        "n_known",
        lit(num_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return the leave-one-out discount estimate (Ney, Essen and Kneser, 1994), clipped to avoid 0 and 1."""
    return min(
        max((num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2), 0.1), 0.9
    )


def _summarize_counts(counts: np.ndarray) -> dict[str, int]:
    totals = {
        "n_tokens": counts,
        "n_types": counts > 0,
        "n_once": counts == 1,
        "n_twice": counts == 2,
    }
    return {name: int(values.sum()) for name, values in totals.items()}


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _is_training_token(chunk: PartitionMessages) -> np.ndarray:
    return np.repeat(
        get_passthrough_columns(chunk)["trained_on"].to_numpy(zero_copy_only=False),
        chunk["lengths"],
    )


def _hash_pairs(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(contexts) + targets)


def _distinct_pairs(
    codes: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and target codes of a chunk's distinct pairs, and each token's pair index.

    The first token of a text has the end-of-text token as its context.
    """
    pairs, token_to_pair = factorize(np.roll(codes, 1) * vocab_size + codes)
    return *np.divmod(pairs, vocab_size), token_to_pair


def _word_counts(chunks_df: DataFrame, num_shards: int) -> DataFrame:
    """Aggregate training word counts by shard.

    Each shard stores its ``words`` and ``counts``, the requesting chunks (``askers``) and the word index of each
    request (``slots``).
    """

    def emit_counts(chunk: PartitionMessages) -> Iterator[dict]:
        words = chunk["words"]
        counts = np.bincount(
            chunk["codes"][_is_training_token(chunk)], minlength=len(words)
        )
        yield scatter(
            chunk.place, hash_to_shard(words, num_shards), words=words, counts=counts
        )

    def merge_counts(requests: PartitionMessages) -> Iterator[dict]:
        words, slots = factorize(requests["words"])
        counts = _sum_by_index(slots, requests["counts"], len(words))
        totals = _summarize_counts(counts)
        yield make_local_message(
            requests.place,
            words=words,
            counts=counts,
            askers=requests.senders,
            slots=slots,
            **totals,
        )

    requests_df = map_messages(
        emit_counts, build_message_schema("words", "counts"), chunks_df
    )
    return cogroup_by_partition(
        merge_counts,
        build_message_schema(
            "words", "counts", "askers", "slots", plain=_COUNT_TOTALS_SCHEMA
        ),
        requests_df,
    )


def _count_pairs(chunks_df: DataFrame, num_shards: int, wave: int) -> DataFrame:
    """Aggregate training pair counts for the shards in one wave.

    Each shard stores the ``counts`` of its repeated pairs, with ``contexts`` and ``dishes`` (target words) as indices
    into ``words``. A pair seen once always has one table and needs no entry. Slot 0 therefore represents all pairs
    unseen in training, slot 1 all pairs seen once, and the remaining slots the repeated pairs.
    """

    def emit_counts(chunk: PartitionMessages) -> Iterator[dict]:
        words = chunk["words"]
        contexts, targets, token_to_pair = _distinct_pairs(chunk["codes"], len(words))
        counts = np.bincount(
            token_to_pair[_is_training_token(chunk)], minlength=len(contexts)
        )
        contexts = words[contexts]
        targets = words[targets]
        shard_ids = hash_to_shard(_hash_pairs(contexts, targets), num_shards)
        wave_indices = np.flatnonzero(shard_ids % _NUM_WAVES == wave)
        order = wave_indices[stable_argsort(shard_ids[wave_indices])]
        yield scatter(
            chunk.place,
            shard_ids[order],
            contexts=contexts[order],
            dishes=targets[order],
            counts=counts[order],
        )

    def merge_counts(requests: PartitionMessages) -> Iterator[dict]:
        contexts = requests["contexts"]
        targets = requests["dishes"]
        pairs, entry_to_pair = factorize(_hash_pairs(contexts, targets))
        counts = _sum_by_index(entry_to_pair, requests["counts"], len(pairs))
        is_repeated = counts > 1
        pair_to_entry = np.empty(len(pairs), np.int64)
        pair_to_entry[entry_to_pair] = np.arange(len(contexts))
        entries = pair_to_entry[is_repeated]
        words, codes = factorize(np.concatenate([contexts[entries], targets[entries]]))
        yield make_local_message(
            requests.place,
            words=words,
            contexts=codes[: len(entries)],
            dishes=codes[len(entries) :],
            counts=counts[is_repeated],
            askers=requests.senders,
            slots=np.where(is_repeated, np.cumsum(is_repeated) + 1, counts)[
                entry_to_pair
            ],
            **_summarize_counts(counts),
        )

    requests_df = map_messages(
        emit_counts, build_message_schema("contexts", "dishes", "counts"), chunks_df
    )
    array_columns = "words", "contexts", "dishes", "counts", "askers", "slots"
    return cogroup_by_partition(
        merge_counts,
        build_message_schema(*array_columns, plain=_COUNT_TOTALS_SCHEMA),
        requests_df,
    )


def _run_gibbs_sampler(
    words_df: DataFrame,
    pairs: DataFrame,
    model: _ModelParams,
    num_sweeps: int,
    scratch: ScratchSpace,
) -> list[tuple[_RootState, DataFrame]]:
    """Return the initial sampler state and the state after each sweep.

    The state (``seating``) has three counts per word: the tables in the word's own restaurant, and its customers and
    tables in the root. Each word shard stores these and their totals in a local message, and scatters the counts to
    the pair shards that requested them.
    """
    words_df = words_df.drop("askers", "slots")
    pairs = pairs.drop("askers", "slots")
    report_schema = build_message_schema("words", "as_context", "as_dish")
    state_schema = build_message_schema(
        "seating", plain="n_customers long, n_tables long"
    )
    chain: list[tuple[_RootState, DataFrame]] = []
    root = _RootState(-1, model.types, model.types)
    scattered_dfs = []
    for sweep in range(num_sweeps + 1):
        reports_df = cogroup_by_partition(
            partial(_emit_shared_table_counts, model, root),
            report_schema,
            pairs,
            *scattered_dfs,
        )
        state_df = scratch.keep(
            cogroup_by_partition(
                partial(_resample_root_tables, model, root),
                state_schema,
                words_df,
                reports_df,
            )
        )
        root = _RootState(sweep, *_sum_columns(state_df, "n_customers", "n_tables"))
        scattered_dfs = [state_df.filter("n_tables IS NULL")]
        chain.append((root, state_df))
    return chain


def _resample_pair_tables(
    model: _ModelParams,
    root: _RootState,
    pairs: PartitionMessages,
    dealt: PartitionMessages,
) -> np.ndarray:
    """Sample table counts for a shard's repeated pairs in the sweep after ``root``.

    ``dealt`` holds the per-word state received from the word shards.
    """
    words = pairs["words"]
    contexts = pairs["contexts"]
    targets = pairs["dishes"]
    sweep = root.sweep + 1
    context_tables, root_customers, root_tables = dealt["seating"].reshape(-1, 3).T
    context_weights = model.discount * sample_gamma(
        model.strength / model.discount + context_tables, model.keys(words, sweep, 0)
    )
    root_weights = sample_gamma(
        root.mass(model, root_customers, root_tables), model.keys(words, sweep, 1)
    )
    new_table_weights = (
        context_weights[contexts]
        * root_weights[targets]
        / (model.strength + root.customers)
    )
    rng_keys = model.keys(_hash_pairs(words[contexts], words[targets]), sweep, 2)
    return sample_table_counts(
        pairs["counts"], new_table_weights, model.discount, rng_keys
    )


def _emit_shared_table_counts(
    model: _ModelParams,
    root: _RootState,
    pairs: PartitionMessages,
    dealt: PartitionMessages | None = None,
) -> Iterator[dict]:
    """Send the word shards the number of customers that joined an existing table, by context and by target word."""
    words = pairs["words"]
    shared_counts = pairs["counts"] - (
        1 if dealt is None else _resample_pair_tables(model, root, pairs, dealt)
    )
    by_context, by_target = (
        _sum_by_index(pairs[column], shared_counts, len(words))
        for column in ("contexts", "dishes")
    )
    yield scatter(
        pairs.place,
        hash_to_shard(words, model.word_shards),
        words=words,
        as_context=by_context,
        as_dish=by_target,
    )


def _resample_root_tables(
    model: _ModelParams,
    root: _RootState,
    shard: PartitionMessages,
    reports: PartitionMessages,
) -> Iterator[dict]:
    words = shard["words"]
    counts = shard["counts"]
    sweep = root.sweep + 1
    slots = np.searchsorted(words, reports["words"].astype(np.uint64))
    context_tables, customers = (
        counts - _sum_by_index(slots, reports[column], len(words))
        for column in ("as_context", "as_dish")
    )
    gamma_shape = np.array([model.strength / model.root_discount + root.tables])
    base_weight = model.root_discount * sample_gamma(
        gamma_shape, model.keys(np.zeros(1, np.uint64), sweep, 3)
    )
    new_table_weights = np.broadcast_to(base_weight / (model.types + 1), len(words))
    tables = sample_table_counts(
        customers, new_table_weights, model.root_discount, model.keys(words, sweep, 4)
    )
    state = np.column_stack([context_tables, customers, tables])
    yield make_local_message(
        shard.place,
        seating=state,
        n_customers=int(customers.sum()),
        n_tables=int(tables.sum()),
    )
    yield scatter(shard.place, reports.senders, seating=state[slots])


def _lookup_word_stats(
    words_df: DataFrame, state_dfs: Sequence[DataFrame]
) -> DataFrame:
    """For each word in each chunk, look up its count and its sampler state in each of ``state_dfs``."""

    def emit_stats(
        shard: PartitionMessages, *local_states: PartitionMessages
    ) -> Iterator[dict]:
        states = np.hstack(
            [sample["seating"].reshape(-1, 3) for sample in local_states]
        )
        slots = shard["slots"]
        yield scatter(
            shard.place,
            shard["askers"],
            counts=shard["counts"][slots],
            seating=states[slots],
        )

    local_dfs = [state_df.filter("n_tables IS NOT NULL") for state_df in state_dfs]
    return cogroup_by_partition(
        emit_stats,
        build_message_schema("counts", "seating"),
        words_df.drop("words"),
        *local_dfs,
    )


def _lookup_pair_stats(
    pairs: DataFrame,
    model: _ModelParams,
    roots: Sequence[_RootState],
    state_dfs: Sequence[DataFrame],
) -> DataFrame:
    """For each pair in each chunk, look up its count and sum its table counts over the sweeps after ``state_dfs``.

    Pair table counts are not stored, so they are recomputed deterministically.
    """

    def emit_stats(
        shard: PartitionMessages, *dealt: PartitionMessages
    ) -> Iterator[dict]:
        tables = sum(
            _resample_pair_tables(model, root, shard, sample)
            for root, sample in zip(roots, dealt)
        )
        counts = np.append([0, 1], shard["counts"])
        tables = np.append([0, len(roots)], tables)
        slots = shard["slots"]
        yield scatter(
            shard.place, shard["askers"], counts=counts[slots], tables=tables[slots]
        )

    scattered_dfs = [state_df.filter("n_tables IS NULL") for state_df in state_dfs]
    return cogroup_by_partition(
        emit_stats, build_message_schema("counts", "tables"), pairs, *scattered_dfs
    )


def _score_chunk(
    model: _ModelParams,
    roots: Sequence[_RootState],
    chunk: PartitionMessages,
    of_words: PartitionMessages,
    of_pairs: PartitionMessages,
) -> Iterator[dict]:
    """Score each text using predictive probabilities averaged over the Gibbs samples."""
    hashes = chunk["words"]
    codes = chunk["codes"]
    lengths = chunk["lengths"]
    counts = of_words["counts"]
    contexts, targets, token_to_pair = _distinct_pairs(codes, len(hashes))
    request_order = stable_argsort(
        hash_to_shard(_hash_pairs(hashes[contexts], hashes[targets]), model.pair_shards)
    )
    mass = np.empty(len(contexts))
    mass[request_order] = of_pairs["counts"] - model.discount * of_pairs[
        "tables"
    ] / len(roots)
    for root, state in zip(
        roots, of_words["seating"].reshape(-1, len(roots), 3).transpose(1, 2, 0)
    ):
        context_tables, root_customers, root_tables = state
        backoff_weights = (model.strength + model.discount * context_tables) / len(
            roots
        )
        root_probs = root.mass(model, root_customers, root_tables) / (
            model.strength + root.customers
        )
        mass += backoff_weights[contexts] * root_probs[targets]
    yield get_passthrough_columns(chunk) | {
        "n_tokens": lengths,
        "n_known": row_sums((counts > 0)[codes], lengths),
        "base_score": row_sums(
            np.log10((counts + 1) / (model.tokens + model.types + 1))[codes], lengths
        ),
        "score": row_sums(
            np.log10(mass / (model.strength + counts[contexts]))[token_to_pair], lengths
        ),
    }
