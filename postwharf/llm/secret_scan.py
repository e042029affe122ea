"""Detect and mask credentials in text, row by row, using only built-in Spark functions.

Three regexes match well-known credential formats. Any other long token is flagged as a secret if it is much more
likely under a Markov model of random strings than under one of ordinary identifiers.
"""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from postwharf.llm.expressions import let, prefix_scan
from postwharf.llm.frames import text_or_empty
from postwharf.llm.markov import TOKEN_CHARACTER, RandomnessModel, log_likelihood_ratio

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Match assignments to credential-like names, cloud access keys, long hex strings and arbitrary long tokens.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_TOKEN_PATTERN = f"(?<!{TOKEN_CHARACTER}){TOKEN_CHARACTER}{{16,}}"

_MIN_ASSIGNED_CHARS = 12
_MIN_RATIO_PER_CHAR = 0.25


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_ratio: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected span.

    Offsets are zero-based and measured in code points, and ``end`` is exclusive. The kinds are ``assign`` (a value of
    at least 12 characters assigned to a name such as ``password``), ``access``, ``hex`` and ``random`` (a token whose
    log-likelihood ratio is at least ``min_ratio`` nats). An ``assign`` span covers only the value, unless
    ``whole_matches`` is set, in which case it runs from the name to the end of the value.

    Spans can overlap only if their kinds differ. They are sorted by start offset, then in ``KINDS`` order. Null or
    empty text has no spans. Rows are scanned independently, including duplicates, and empty input gives empty output.
    """
    secrets = let(
        text_or_empty(text_column),
        lambda text: _find_secret_spans(text, model, min_ratio, whole_matches),
    )
    return documents.withColumn("secrets", secrets)


def mask_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_ratio: float = 8.0,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``, merging overlapping or adjacent spans.

    No rows are dropped. Null text and text without secrets are left unchanged.
    """

    def mask_text(text: Column) -> Column:
        return let(
            _find_secret_spans(text, model, min_ratio),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)),
        )

    original = col(text_column).cast("string")
    return documents.withColumn(
        text_column, coalesce(let(text_or_empty(text_column), mask_text), original)
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_ratio: float, whole_matches: bool = False
) -> Column:
    def get_assignment_length(match: Column) -> Column:
        value_length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return let(
            value_length,
            lambda n: when(
                n >= _MIN_ASSIGNED_CHARS, F.length(match) if whole_matches else n
            ),
        )

    def get_random_token_length(table: Column, match: Column) -> Column:
        threshold = greatest(lit(min_ratio), _MIN_RATIO_PER_CHAR * F.length(match))
        return when(log_likelihood_ratio(match, table) >= threshold, F.length(match))

    rules = (
        (_ASSIGNMENT_PATTERN, get_assignment_length),
        (_ACCESS_KEY_PATTERN, F.length),
        (_HEX_PATTERN, F.length),
    )
    pattern_spans = (
        _find_pattern_spans(text, kind_index, *rule)
        for kind_index, rule in enumerate(rules)
    )
    model_spans = let(
        model.table(),
        lambda table: _find_pattern_spans(
            text, len(rules), _TOKEN_PATTERN, partial(get_random_token_length, table)
        ),
    )
    spans = sort_array(concat(*pattern_spans, model_spans))
    kinds = array(*map(lit, KINDS))
    return transform(
        spans,
        lambda span: struct(
            kinds[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_pattern_spans(
    text: Column,
    kind_index: int,
    pattern: str,
    get_secret_length: Callable[[Column], Column],
) -> Column:
    """Return the secret spans of one kind.

    ``get_secret_length`` returns how many trailing characters of a match are secret, or null to discard the match.
    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    between them.
    """

    def build_span(length: Column, end: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            lit(kind_index).alias("kind"),
            end.alias("end"),
        )

    def locate_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        spans = F.filter(
            zip_with(lengths, ends, build_span), lambda span: span.start.isNotNull()
        )
        return when(array_max(lengths).isNotNull(), spans).otherwise(array())

    def evaluate_matches(matches: Column) -> Column:
        return let(
            transform(matches, lambda match: get_secret_length(match)),
            lambda lengths: locate_spans(matches, lengths),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), evaluate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace ``spans`` in ``text`` with ``mask``.

    Characters are indexed individually because ``substring`` and ``slice`` would rescan the whole text for each span.
    """

    def build_masked_text(characters: Column, max_ends: Column) -> Column:
        def extract_range(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end), lambda i: when(i < end, characters[i])),
                "",
            )

        def render_gap_and_mask(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                (index == 0) | (span.start > previous_end),
                concat(extract_range(previous_end, span.start), lit(mask)),
            )

        return concat(
            array_join(transform(spans, render_gap_and_mask), ""),
            extract_range(array_max(max_ends), size(characters)),
        )

    running_max_ends = prefix_scan(transform(spans, lambda span: span.end), greatest)
    return let(
        split(text, ""),
        lambda characters: let(
            running_max_ends, lambda max_ends: build_masked_text(characters, max_ends)
        ),
    )
