"""Center initialization and reseeding of empty clusters."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    try_element_at,
    xxhash64,
)

from tabsift.functions.seeds import (
    Candidates,
    choose_initial_centers,
    sample_candidates,
)
from tabsift.functions.vectors import Block, block_from_arrow
from tabsift.operators.clustering.centers import (
    COORDINATES_SCHEMA,
    NEGLIGIBLE_DISTANCE,
    Centers,
    Scanner,
)
from tabsift.operators.lookup import SizedTable
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NUMBERS,
    SIZE_DIM,
    WEIGHT,
    FeatureSpace,
    explode_vector_entries,
)
from tabsift.operators.ranking import max_row_per_key, top_n_per_group
from tabsift.session import get_shuffle_partitions

# Pickle the block mappers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One uniform and two distance-weighted sampling rounds, each with up to _OVERSAMPLING candidates per cluster.
_N_DRAWS, _OVERSAMPLING = 3, 4
CANDIDATES_PER_CLUSTER = _N_DRAWS * _OVERSAMPLING

_CANDIDATE_COLUMNS = ["seed", GROUP, NUMBERS, HOT_SLOTS]
_CANDIDATE_SCHEMA = (
    f"seed bigint, {GROUP} bigint, {NUMBERS} array<double>, {HOT_SLOTS} array<bigint>"
)


class FitConfig(NamedTuple):
    """Settings for one model: number of clusters, random seed and number of initialization attempts."""

    k: int
    seed: int
    attempts: int = 8


def init_centers(
    scanner: Scanner, space: FeatureSpace, configs: Sequence[FitConfig]
) -> DataFrame:
    """Return the initial center coordinates of every group; ``start`` is the index into ``configs``.

    Implements k-means|| (Bahmani et al., 2012). A few passes over all rows sample candidates, favouring
    vectors far from earlier candidates, and a final pass weights each by the rows nearest to it. Only a
    group's weighted candidates are shuffled into a single task. Configs with the same seed share candidates.
    """
    config_tuples = [tuple(config) for config in configs]
    n_lanes = {config.seed: _OVERSAMPLING * config.k for config in sorted(configs)}
    for round_index in range(_N_DRAWS):
        samples_df = scanner.visit(
            partial(_sample_candidates, n_lanes, round_index),
            f"{_CANDIDATE_SCHEMA}, lane bigint, time double",
        )
        selected_df = samples_df.groupBy("seed", GROUP, "lane").agg(
            F.min(struct("time", NUMBERS, HOT_SLOTS)).alias("winner")
        )
        scanner.add_candidates(
            selected_df.select(
                "seed", GROUP, f"winner.{NUMBERS}", f"winner.{HOT_SLOTS}"
            )
        )
    weights_df = scanner.visit(
        partial(_compute_candidate_weights, list(n_lanes)),
        f"{_CANDIDATE_SCHEMA}, {WEIGHT} double",
    )

    def init_group_centers(
        key: tuple[pa.Scalar, pa.Scalar], table: pa.Table
    ) -> pa.Table:
        group, config_index = (scalar.as_py() for scalar in key)
        block = block_from_arrow(
            *[
                table[name].combine_chunks()
                for name in (GROUP, NUMBERS, HOT_SLOTS, WEIGHT)
            ]
        )
        dims, centers = choose_initial_centers(
            Candidates(block), *config_tuples[config_index]
        )
        clusters, dim_indices = np.nonzero((centers != 0) | (dims < len(block.numbers)))
        return pa.table(
            {
                GROUP: np.full(len(dim_indices), group),
                "cluster": clusters.astype(np.int32),
                "dim": dims[dim_indices],
                "value": centers[clusters, dim_indices],
                "start": np.full(len(dim_indices), config_index, np.int32),
            }
        )

    n_partitions = max(
        1,
        min(
            get_shuffle_partitions(weights_df.sparkSession),
            space.n_groups * len(configs),
        ),
    )
    candidates_df = weights_df.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    exploded_df = candidates_df.select(
        "*",
        posexplode(lit([config.seed for config in configs])).alias("start", "own_seed"),
    )
    partitioned_df = exploded_df.where("seed = own_seed").repartition(
        n_partitions, GROUP, "start"
    )
    return partitioned_df.groupBy(GROUP, "start").applyInArrow(
        init_group_centers, f"{COORDINATES_SCHEMA}, start int"
    )


def reseed_empty_clusters(
    points_df: DataFrame, centers: Centers, clusters_df: DataFrame
) -> DataFrame:
    """Return the coordinates of ``centers`` with empty clusters reseeded at points far from any center.

    ``clusters_df`` lists the non-empty clusters.
    """
    empty_ids = array_except(lit(list(range(centers.k))), collect_list("cluster"))
    empty_clusters = SizedTable.measure(
        clusters_df.groupBy(GROUP)
        .agg(empty_ids.alias("vacant"))
        .where(size("vacant") > 0)
    )
    labelled_df = centers.assign(
        empty_clusters.join_to(points_df.select(GROUP, NUMBERS, HOT_SLOTS), [GROUP])
    )
    # Take the farthest row per hash bucket to get distinct vectors without shuffling all rows.
    bucket = pmod(xxhash64(NUMBERS, HOT_SLOTS), 16 * centers.k)
    candidates_df = labelled_df.where(
        col("sq_distance") > NEGLIGIBLE_DISTANCE
    ).withColumn("bucket", bucket)
    farthest_df = max_row_per_key(
        candidates_df, [GROUP, "bucket"], ["sq_distance", NUMBERS, HOT_SLOTS]
    )
    ranked_df = top_n_per_group(
        farthest_df, [GROUP], [desc("sq_distance"), "bucket"], centers.k, "place"
    )
    assigned_df = ranked_df.select(
        GROUP, try_element_at("vacant", "place").alias("cluster"), NUMBERS, HOT_SLOTS
    )
    reseeded = SizedTable.measure(assigned_df.dropna(subset="cluster"))
    joined_df = reseeded.join_to(centers.coordinates(), [GROUP, "cluster"], "left")
    new_coordinates_df = explode_vector_entries(reseeded.rows, centers.space).where(
        col("dim") != SIZE_DIM
    )
    return (
        joined_df.where(col(HOT_SLOTS).isNull())
        .unionByName(new_coordinates_df)
        .drop(NUMBERS, HOT_SLOTS)
    )


def _sample_candidates(
    n_lanes: Mapping[int, int],
    number: int,
    blocks: Iterable[Block],
    candidates: pa.Table | None,
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates sampled from each block for every seed in sampling round ``number``."""
    candidates_by_seed = (
        {}
        if candidates is None
        else {seed: _get_candidates_for_seed(candidates, seed)[1] for seed in n_lanes}
    )
    for block in blocks:
        for seed in n_lanes:
            distances = (
                candidates_by_seed[seed].nearest(block)[1]
                if candidates_by_seed
                else np.ones(len(block.group))
            )
            row_indices, lanes, sampling_keys = sample_candidates(
                block, distances, n_lanes[seed], (seed, number)
            )
            vectors = [
                _to_list_array(block.numbers[:, row_indices]),
                _to_list_array(block.slots()[:, row_indices]),
            ]
            columns = [
                np.full(len(row_indices), seed),
                block.group[row_indices],
                *vectors,
                lanes,
                sampling_keys,
            ]
            yield pa.record_batch(columns, [*_CANDIDATE_COLUMNS, "lane", "time"])


def _compute_candidate_weights(
    seeds: Sequence[int], blocks: Iterable[Block], candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates, each with the total weight of the rows in ``blocks`` nearest to it."""
    candidate_sets = [_get_candidates_for_seed(candidates, seed) for seed in seeds]
    weights = [np.zeros(len(table)) for table, _ in candidate_sets]
    for block in blocks:
        for (_, seed_candidates), seed_weights in zip(candidate_sets, weights):
            np.add.at(seed_weights, seed_candidates.nearest(block)[0], block.weight)
    for (table, _), seed_weights in zip(candidate_sets, weights):
        columns = [table[name].combine_chunks() for name in _CANDIDATE_COLUMNS]
        yield pa.record_batch(
            [*columns, seed_weights], [*_CANDIDATE_COLUMNS, WEIGHT]
        ).filter(seed_weights > 0)


def _get_candidates_for_seed(
    candidates: pa.Table, seed: int
) -> tuple[pa.Table, Candidates]:
    table = candidates.filter(pc.equal(candidates["seed"], seed))
    return table, Candidates(
        block_from_arrow(
            *[table[name].combine_chunks() for name in (GROUP, NUMBERS, HOT_SLOTS)]
        )
    )


def _to_list_array(column_values: np.ndarray) -> pa.ListArray:
    n_columns, n_rows = column_values.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * n_columns, column_values.T.ravel()
    )
