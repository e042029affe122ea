"""Mixing a corpus to target shares by iterative proportional fitting (Deming and Stephan, 1940).

Documents are summed into *cells*, one per combination of source, language and topic. Each cell has a probability of
being sampled. A round scales these, one dimension after the other, so that the expected tokens of each of its values
meet their goal. No probability may exceed 1, so no document is repeated, and other cells make up for a full one.
The cells stay spread over the cluster, so sources may be as many as web hosts. Only built-in functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    create_map,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from postwharf.llm.frames import deterministic_uniform, workspace
from postwharf.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_null_safe,
    estimate_row_bytes,
)
from postwharf.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class TemperedTarget:
    """Shares in proportion to a power of each value's tokens: 1 keeps them as they are, 0 makes them equal."""

    exponent: float


Target = Mapping[str, float] | TemperedTarget

# Sources and languages are evened out, and topics keep their shares as far as that allows.
DEFAULT_TARGETS: Mapping[str, Target] = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(1.0),
}

# Each scaling reads the cells twice and so doubles the plan; after this many they are written out.
_DIMENSIONS_PER_TABLE = 3


@dataclass(frozen=True)
class _Dimension:
    """A column of the cells with its target. It is ``small`` if a table of its values has been measured to be."""

    column: str
    target: Target
    tokens_per_weight: float
    small: bool

    def scale(self, cells: DataFrame) -> DataFrame:
        """Scale the probabilities of each value's cells by the ratio of its goal to its expected tokens."""
        tokens = col("tokens")
        probability = col("probability")
        goal = (
            _target_weight(self.target, col(self.column), F.sum(tokens))
            * self.tokens_per_weight
        )
        factor = coalesce(try_divide(goal, F.sum(tokens * probability)), lit(1.0))
        factors = cells.groupBy(self.column).agg(factor.alias("factor"))
        scaled = join_null_safe(
            cells, broadcast(factors) if self.small else factors, [self.column], "left"
        )
        return scaled.withColumn(
            "probability", least(probability * col("factor"), lit(1.0))
        ).drop("factor")


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target] = DEFAULT_TARGETS,
    token_share: float = 0.5,
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_rounds: int = 50,
) -> DataFrame:
    """Add each document's sampling ``probability``, and whether it is ``selected``.

    The sample is expected to hold ``token_share`` of all tokens. ``targets`` gives, per column, weights for its values
    or a tempering. A value without a weight gets none, and the weights of values that the corpus lacks go to the
    others. A value with fewer tokens than its goal is taken whole. Where targets contradict each other, the first
    prevails. Rounds end once they move less than ``tolerance`` of the sample.

    Null is a value like any other. A null or negative number of tokens is 0, and a cell without tokens follows its
    values' factors. The draw depends only on ``seed``, id, size and cell, so repeated rows stay or go together.
    An empty table stays empty. The input is read twice, so it should be cheap to read.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1.")
    by_column = {
        f"value_{number}": target for number, target in enumerate(targets.values())
    }
    values = [
        col(column).cast("string").alias(name)
        for column, name in zip(targets, by_column)
    ]
    tokens = greatest(col(tokens_column).cast("long"), lit(0))
    rows = documents.select(
        struct("*").alias("row"),
        struct(*values).alias("cell"),
        tokens.alias("tokens"),
        deterministic_uniform(lit(seed), id_column, tokens, *values).alias("draw"),
    )
    with workspace(documents.sparkSession) as scratch:
        cells = scratch.keep(
            rows.select("cell.*", "tokens")
            .groupBy(*by_column)
            .agg(F.sum("tokens").alias("tokens"))
        )
        dimensions = _measure_dimensions(cells, by_column, token_share)
        raked = _rake(
            cells.withColumn("probability", lit(token_share)),
            dimensions,
            tolerance,
            max_rounds,
            scratch,
        )
        raked = materialize(
            raked.select(struct(*by_column).alias("cell"), "probability")
        )
    drawn = join_null_safe(rows, broadcast_if_small(raked), ["cell"], "left")
    row = col("row").withField("probability", col("probability"))
    return drawn.select(
        row.withField("selected", col("draw") < col("probability")).alias("row")
    ).select("row.*")


def build_mixture_report(
    mixed: DataFrame, columns: list[str], tokens_column: str = "n_tokens"
) -> DataFrame:
    """Per ``dimension`` and ``value`` of a mixed corpus: its ``tokens``, and those ``expected`` and ``sampled``."""
    tokens = greatest(col(tokens_column).cast("long"), lit(0))
    margins = [
        struct(lit(name).alias("dimension"), col(name).cast("string").alias("value"))
        for name in columns
    ]
    rows = mixed.select(
        inline(array(*margins)), tokens.alias("tokens"), "probability", "selected"
    )
    return rows.groupBy("dimension", "value").agg(
        F.sum("tokens").alias("tokens"),
        F.sum(col("tokens") * col("probability")).alias("expected"),
        F.sum(col("tokens") * col("selected").cast("long")).alias("sampled"),
    )


def _measure_dimensions(
    cells: DataFrame, targets: Mapping[str, Target], token_share: float
) -> list[_Dimension]:
    """Measure each column of the cells: the size of its values, and the tokens that one unit of weight is worth."""
    margins = cells.select(
        posexplode(array(*targets)).alias("dimension", "value"), "tokens"
    )
    margins = margins.groupBy("dimension", "value").agg(F.sum("tokens").alias("tokens"))
    weights = array(
        *(
            _target_weight(target, col("value"), col("tokens"))
            for target in targets.values()
        )
    )
    worth = coalesce(
        try_divide(token_share * F.sum("tokens"), F.sum(weights[col("dimension")])),
        lit(0.0),
    )
    small = F.sum(estimate_row_bytes(["value", "tokens"])) <= BROADCAST_BYTES
    measured = {
        number: figures
        for number, *figures in margins.groupBy("dimension").agg(worth, small).collect()
    }
    return [
        _Dimension(*named, *measured.get(number, (0.0, True)))
        for number, named in enumerate(targets.items())
    ]


def _target_weight(target: Target, value: Column, tokens: Column) -> Column:
    if isinstance(target, TemperedTarget):
        weight = F.pow(tokens, float(target.exponent))
    elif not target or min(target.values()) < 0:
        raise ValueError(
            "A target needs at least one weight, and none may be negative."
        )
    else:
        weight = create_map(
            *(
                lit(x)
                for name, share in target.items()
                for x in (str(name), float(share))
            )
        )[value]
    return coalesce(when(tokens > 0, weight), lit(0.0))


def _rake(
    cells: DataFrame,
    dimensions: list[_Dimension],
    tolerance: float,
    max_rounds: int,
    scratch: ScratchSpace,
) -> DataFrame:
    probability = col("probability")
    tokens = col("tokens")
    for _ in range(max_rounds):
        cells = cells.withColumn("before", probability)
        for number, dimension in reversed(list(enumerate(dimensions))):
            cells = dimension.scale(cells)
            if number % _DIMENSIONS_PER_TABLE == 0:
                cells = scratch.keep(cells)
        moved = try_divide(
            F.sum(tokens * F.abs(probability - col("before"))),
            F.sum(tokens * probability),
        )
        if (cells.agg(moved).first()[0] or 0) < tolerance:
            break
    return cells
