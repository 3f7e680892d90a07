"""Euclidean k-means (Lloyd's algorithm) in which every iteration is one Spark job over all rows.

Unlike ``pyspark.ml``'s estimator, it fits many models in the same pass (per group, per cluster
count, per initialization), can warm-start from given centers, reseeds empty clusters while distinct
rows remain, and does not require the centers to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabsift.functions.cells import column
from tabsift.operators.clustering.broadcast_centers import (
    BlockScanner,
    BroadcastCenters,
)
from tabsift.operators.clustering.centers import (
    COORDINATE_BYTES,
    NEGLIGIBLE_DISTANCE,
    Centers,
    Scanner,
    IterationStats,
)
from tabsift.operators.clustering.seeding import (
    CANDIDATES_PER_CLUSTER,
    FitConfig,
    init_centers,
    reseed_empty_clusters,
)
from tabsift.operators.clustering.sharded_centers import ShardScanner
from tabsift.operators.clustering.table_centers import JoinScanner, TableCenters
from tabsift.operators.points import Points, FeatureSpace
from tabsift.session import get_broadcast_limit, temporary_conf_defaults
from tabsift.workspace import checkpoint

# Defaults for the clustering job: number of clusters, iteration limit and random seed.
DEFAULT_K = 5
DEFAULT_MAX_ITER = 20
DEFAULT_SEED = 42

# A fit has converged once no center would move farther than this in the encoded feature space.
DEFAULT_TOLERANCE = 1e-4

# Each cached row is a whole block of points, so Spark's rows-per-batch limit does not keep batches small.
_SCAN_CONF_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_CentersLoader = Callable[[DataFrame, FeatureSpace, int], Centers]


@dataclass(frozen=True)
class KMeansModel:
    """A fitted model: the final centers, their statistics from the last pass, and (wssse, n_moved) per pass."""

    centers: Centers
    last_step: IterationStats
    history: tuple[tuple[float, int], ...]

    @property
    def wssse(self) -> float:
        """The sum of squared distances from all rows to their nearest final center."""
        return self.last_step.wssse

    def clusters(self) -> DataFrame:
        """Return ``n_rows`` and ``wssse`` for each non-empty cluster."""
        return self.last_step.clusters()


def load_centers(coordinates: DataFrame, space: FeatureSpace, k: int) -> Centers:
    """Load centers from their coordinates: broadcast if within the limit, otherwise as a distributed table."""
    loader, _ = _select_strategy(coordinates, space, k)
    return loader(coordinates, space, k)


def fit_kmeans(
    points: Points,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> KMeansModel:
    """Fit ``k`` centers to each group of ``points``, capped at the group's number of distinct vectors.

    The result depends on the rows and the seed, but not on partitioning or on how the centers are stored.
    """
    return fit_kmeans_models(points, [FitConfig(k, seed)], max_iter, tolerance)[0]


def fit_kmeans_models(
    points: Points,
    configs: Sequence[FitConfig],
    max_iter: int = DEFAULT_MAX_ITER,
    tolerance: float = DEFAULT_TOLERANCE,
) -> list[KMeansModel]:
    """Fit one model per config. Models that have not yet converged share each pass over the points."""
    validate_kmeans_params(min(config.k for config in configs), max_iter, tolerance)
    loader, open_scanner = _select_strategy(
        points.rows, points.space, sum(config.k for config in configs)
    )
    with _managed_scanner(open_scanner, points) as scanner:
        return _fit_models(scanner, loader, points, configs, max_iter, tolerance)


def fit_and_label(
    points: Points,
    keep: Sequence[str],
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Fit a model as `fit_kmeans` does and return the ``keep`` columns of ``points`` with each row's ``cluster``.

    For very high-cardinality columns, this avoids the shuffles needed to re-encode the rows and join the centers.
    """
    validate_kmeans_params(k, max_iter, tolerance)
    loader, open_scanner = _select_strategy(points.rows, points.space, k, keep)
    with _managed_scanner(open_scanner, points) as scanner:
        (model,) = _fit_models(
            scanner, loader, points, [FitConfig(k, seed)], max_iter, tolerance
        )
        if isinstance(scanner, ShardScanner):
            return scanner.label(model.centers)
    return model.centers.assign(points.rows).select(*map(column, keep), "cluster")


def refine_centers(
    points: Points,
    initial_centers: Centers,
    max_iter: int = DEFAULT_MAX_ITER,
    count_moves: bool = False,
) -> KMeansModel:
    """Run up to ``max_iter`` iterations from ``initial_centers``, preserving their cluster ids.

    Centers of empty clusters are left unchanged. Stops early once further iterations would have no effect.
    ``count_moves`` records how many rows are reassigned, which doubles the number of distance computations.
    """
    _, open_scanner = _select_strategy(points.rows, points.space, initial_centers.k)
    fit = _FitState(initial_centers, max_iter, count_moves=count_moves)
    with _managed_scanner(open_scanner, points) as scanner:
        while not fit.is_done:
            _evaluate_fits(scanner, [fit])
            fit.advance(tolerance=0.0)
    return fit.model()


def validate_kmeans_params(
    k: int, max_iter: int, tolerance: float = DEFAULT_TOLERANCE
) -> None:
    """Raise ``ValueError`` if ``k``, ``max_iter`` or ``tolerance`` is out of range."""
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    if max_iter < 1:
        raise ValueError(f"max_iter must be at least 1, not {max_iter}")
    if not tolerance >= 0:
        raise ValueError(f"tolerance must be 0 or more, not {tolerance}")


@dataclass
class _FitState:
    """Mutable state of one model during fitting."""

    centers: Centers
    iterations_left: int
    repairs_left: int = 0
    count_moves: bool = False
    previous: Centers | None = None
    step: IterationStats | None = None
    is_done: bool = False
    history: list[tuple[float, int]] = field(default_factory=list)

    def advance(self, tolerance: float) -> None:
        has_converged = self.step.squared_shift <= max(
            tolerance**2, NEGLIGIBLE_DISTANCE
        )
        self.is_done = has_converged or not self.iterations_left
        if not self.is_done:
            self.previous, self.centers = (
                self.centers if self.count_moves else None
            ), self.step.means
            self.iterations_left -= 1

    def restart_from(self, centers: Centers) -> None:
        self.previous, self.centers = None, centers
        self.repairs_left -= 1

    def put_in_order(self) -> bool:
        """Renumber the centers in sorted order and return whether any cluster id changed."""
        old_centers = self.centers
        self.previous, self.centers = None, old_centers.in_order()
        return self.centers is not old_centers

    def model(self) -> KMeansModel:
        return KMeansModel(self.centers, self.step, tuple(self.history))


@contextmanager
def _managed_scanner(
    open_scanner: Callable[[Points], Scanner], points: Points
) -> Iterator[Scanner]:
    with temporary_conf_defaults(
        points.rows.sparkSession, _SCAN_CONF_DEFAULTS
    ), closing(open_scanner(points)) as scanner:
        yield scanner


def _fit_models(
    scanner: Scanner,
    loader: _CentersLoader,
    points: Points,
    configs: Sequence[FitConfig],
    max_iter: int,
    tolerance: float,
) -> list[KMeansModel]:
    initial_coords = init_centers(scanner, points.space, configs)
    initial_coords = checkpoint(initial_coords) if len(configs) > 1 else initial_coords
    fits = [
        _FitState(
            loader(initial_coords.where(col("start") == index), points.space, config.k),
            max_iter,
            repairs_left=2 * config.k,
        )
        for index, config in enumerate(configs)
    ]
    while active_fits := [fit for fit in fits if not fit.is_done]:
        _evaluate_fits(scanner, active_fits)
        for fit in active_fits:
            if fit.step.has_vacancy and fit.repairs_left:
                reseeded_coords = reseed_empty_clusters(
                    points.rows, fit.centers, fit.step.clusters()
                )
                fit.restart_from(loader(reseeded_coords, points.space, fit.centers.k))
            else:
                fit.advance(tolerance)
    # Ties go to the lowest cluster id, so renumbered centers must be re-evaluated.
    _evaluate_fits(scanner, [fit for fit in fits if fit.put_in_order()])
    return [fit.model() for fit in fits]


def _evaluate_fits(scanner: Scanner, fits: Sequence[_FitState]) -> None:
    if fits:
        for fit, stats in zip(
            fits, scanner.steps([(fit.centers, fit.previous) for fit in fits])
        ):
            fit.step = stats
            fit.history.append((stats.wssse, stats.n_moved))


def _select_strategy(
    df: DataFrame, space: FeatureSpace, n_centers: int, keep: Sequence[str] = ()
) -> tuple[_CentersLoader, Callable[[Points], Scanner]]:
    """Choose the centers loader and scanner factory based on the size of the model and its candidates."""
    n_candidate_values = (
        space.n_groups
        * CANDIDATES_PER_CLUSTER
        * (space.n_numbers + len(space.slot_ranges))
    )
    broadcast_limit = get_broadcast_limit(df.sparkSession)
    if n_centers * n_candidate_values * COORDINATE_BYTES > broadcast_limit:
        return TableCenters, JoinScanner
    if n_centers * space.n_coordinates * COORDINATE_BYTES > broadcast_limit:
        return TableCenters, partial(ShardScanner, k=n_centers, keep=keep)
    return BroadcastCenters.collect, BlockScanner
