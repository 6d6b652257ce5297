"""Actor centrality: PageRank over the actor-title-actor random walk."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.plans.network.cast_graph import CastGraph
from reelmart.sources.scratch import ScratchTable


def compute_pagerank(
    credits: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each actor's PageRank ``score``, with relative error bounded by ``tolerance``. Scores sum to 1.

    Each actor's score is split evenly among their titles, and each title's total among its cast.
    The new score is ``damping`` times the incoming contributions, plus a uniform teleport term.

    The transition matrix has no negative eigenvalues, so Chebyshev iteration applies. At the default
    damping it scales the error by 0.44 per iteration, compared with 0.85 for power iteration.
    """
    with CastGraph(credits) as graph:
        # Scores are scaled to a mean of 1 during iteration and initialized from title counts.
        actor_count = graph.actors().count()
        initial_score = (
            1 - damping + damping * actor_count / max(graph.size, 1) * F.col("titles")
        )
        initial_state = graph.actors().withColumns(
            {"score": initial_score, "step": F.lit(0.0)}
        )
        state = ScratchTable(_with_residual(initial_state, graph, damping))

        weights = _generate_chebyshev_weights(damping)
        while (error := _compute_error_bound(state.rows, damping)) > tolerance:
            for _ in range(_estimate_iterations(error, tolerance, damping)):
                momentum, gain = next(weights)
                step = momentum * F.col("step") + gain * F.col("residual")
                with state as previous_state:
                    updated = previous_state.rows.withColumns(
                        {"score": F.col("score") + step, "step": step}
                    )
                    state = ScratchTable(_with_residual(updated, graph, damping))

    # Round to single precision to remove summation-order noise, so actors with the same titles tie exactly.
    score = (F.col("score") / actor_count).cast("float").cast("double")
    return state.keep().select("actor_id", score.alias("score"))


def _with_residual(state: DataFrame, graph: CastGraph, damping: float) -> DataFrame:
    """Add ``residual``: the score after one PageRank update minus the current score."""
    actor_shares = state.select(
        "actor_id", (F.col("score") / F.col("titles")).alias("share")
    )
    title_shares = (
        graph.to_titles(actor_shares)
        .groupBy("show_id")
        .agg(F.avg("share").alias("share"))
    )
    contributions = graph.to_casts(title_shares).select("actor_id", "share")
    state_columns = [
        F.max(column).alias(column) for column in ("titles", "score", "step")
    ]
    residual = 1 - damping + damping * F.sum("share") - F.max("score")
    return (
        contributions.unionByName(state, allowMissingColumns=True)
        .groupBy("actor_id")
        .agg(*state_columns, residual.alias("residual"))
    )


def _compute_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every score, capped at 1.

    Residuals of ``r * (1 - damping)`` perturb the solution by ``r`` times itself. Residuals of
    ``r * (1 - damping) * min_share * titles`` perturb it by ``r * min_share * titles``, which is at most
    ``r`` times the current score. The smallest ``r`` for which the two terms together bound all
    residuals therefore bounds the relative error by ``2r / (1 - r)``.
    """
    min_share = state.select(
        F.greatest(F.min(F.col("score") / F.col("titles")), F.lit(0.0))
    ).scalar()
    residual_scale = (1 - damping) * (1 + min_share * F.col("titles"))
    ratio = (
        state.select((F.abs("residual") / residual_scale).alias("r"))
        .agg(F.max("r"))
        .first()[0]
        or 0.0
    )
    return 2 * ratio / (1 - ratio) if ratio < 1 / 3 else 1.0


def _estimate_iterations(error: float, tolerance: float, damping: float) -> int:
    """Estimate the iterations needed to reach the tolerance, so that convergence is checked less often."""
    root = math.sqrt(1 - damping)
    return math.ceil(math.log(tolerance / error, (1 - root) / (1 + root)))


def _generate_chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield the weights of the previous step and the residual, for eigenvalues in [1 - damping, 1]."""
    centre, radius = 1 - damping / 2, damping / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield previous_ratio * ratio, 2 * ratio / radius
