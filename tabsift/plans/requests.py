"""Process a table of clustering and mining job requests.

A request specifies a dataset and an output location. The dataset is read from a `LineArchive` or, if there
is no archive, from a CSV path. Each dataset is processed once, however many requests refer to it. A failed
request returns a status and a ``reason``, writes no output, and does not block other requests.
Rerunning the same requests overwrites all their outputs.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size

from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_TOLERANCE,
    validate_kmeans_params,
)
from tabsift.operators.mining.frequent import DEFAULT_MIN_SUPPORT, validate_min_support
from tabsift.plans.cluster_job import NoRowsError, TooManyLevelsError, cluster_dataset
from tabsift.plans.mine_job import mine_dataset, mine_datasets, write_itemsets
from tabsift.sources.csv_files import CsvTable, read_csv, write_csv
from tabsift.sources.line_archive import LineArchive
from tabsift.sources.paths import safe_join_path, is_inside, requires_ascii_names
from tabsift.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

# Output name templates. The stem is the dataset name up to its first dot.
CLUSTERING_RESULT_TEMPLATE = "{algorithm}_{dataset_name}.csv"
MINING_RESULT_TEMPLATE = "{output_path}/{node_name}_{stem}_FP_Growth.dat"

# Clustering requests are rejected if a categorical column's cardinality exceeds this limit.
DEFAULT_MAX_LEVELS = 1000

_MAX_CONCURRENT_JOBS = 6
_STATUS_BY_ERROR = {NoRowsError: "empty", TooManyLevelsError: "too_wide"}
_RESPONSE_SCHEMA = "request_id bigint, status string, reason string"


@dataclass(frozen=True)
class _DatasetOutcome:
    """A dataset's processing status and, if it is ``ok``, its metrics and a callback that writes its output."""

    status: str
    figures: tuple = ()
    write: Callable[[str], None] | None = None
    reason: str | None = None

    @classmethod
    def of_error(cls, error: Exception) -> _DatasetOutcome:
        """Map an exception to a status, using the first line of its message as the reason."""
        is_missing = (
            isinstance(error, AnalysisException)
            and error.getCondition() == "PATH_NOT_FOUND"
        )
        status = (
            "missing" if is_missing else _STATUS_BY_ERROR.get(type(error), "failed")
        )
        if status == "failed":
            logger.error("A request failed", exc_info=error)
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return cls(status, reason=message.strip().partition("\n")[0])


_NOT_ARCHIVED_OUTCOME = _DatasetOutcome(
    "missing", reason="The archive has no lines of this dataset"
)


@dataclass
class _Response:
    """A request's ID, output name and outcome."""

    request_id: int
    name: str
    outcome: _DatasetOutcome

    @property
    def is_ok(self) -> bool:
        return self.outcome.status == "ok"

    def row(self, *extra_values: object) -> tuple:
        """Return the ID, status and reason, followed by the output name, metrics and ``extra_values`` if ``ok``."""
        details = (
            (self.name, *self.outcome.figures, *extra_values) if self.is_ok else ()
        )
        return (self.request_id, self.outcome.status, self.outcome.reason, *details)


def serve_clustering_requests(
    requests: DataFrame,
    archive: LineArchive | None,
    output_dir: str,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    max_levels: int = DEFAULT_MAX_LEVELS,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Process the requests for the ``cluster`` service and return one response row per request.

    The status is ``ok``, ``missing``, ``empty``, ``too_wide`` or ``failed``. An ``ok`` response includes
    ``result_name`` (relative to ``output_dir``), ``n_rows``, ``n_slots`` and ``wssse``.
    """

    def cluster_one(dataset: CsvTable) -> _DatasetOutcome:
        result = cluster_dataset(
            dataset, k, max_iter, max_levels=max_levels, tolerance=tolerance
        )
        metrics = (result.encoding.n_rows, result.encoding.width, result.model.wssse)
        return _DatasetOutcome("ok", metrics, partial(write_csv, result.rows))

    def cluster_all(dataset_paths: Sequence[str]) -> dict[str, _DatasetOutcome]:
        if archive is None:
            return _process_files(spark, dataset_paths, cluster_one)
        tables = archive.tables(dataset_paths)
        return dict(
            zip(
                tables,
                _run_concurrently(
                    spark, partial(_try_process, cluster_one), tables.values()
                ),
            )
        )

    validate_kmeans_params(k, max_iter, tolerance)
    spark = requests.sparkSession
    pending = _pending(requests, "cluster")
    responses = _write_results_and_respond(
        spark,
        pending,
        _process_datasets(_distinct_dataset_paths(pending), cluster_all),
        CLUSTERING_RESULT_TEMPLATE,
        output_dir,
    )
    schema = f"{_RESPONSE_SCHEMA}, result_name string, n_rows bigint, n_slots bigint, wssse double"
    return create_local_dataframe(
        spark, [response.row() for response in responses], schema
    )


def serve_mining_requests(
    requests: DataFrame,
    archive: LineArchive | None,
    output_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Process the requests for the ``mine`` service and return one response row per request.

    The status is ``ok``, ``missing`` or ``failed``. An ``ok`` response includes ``result_path`` (relative to
    ``output_dir``), ``n_rows``, ``n_itemsets`` and ``is_current``, which is false if a later request for the
    same path superseded it.
    """

    def mine_one(dataset: CsvTable) -> _DatasetOutcome:
        itemsets = mine_dataset(dataset, min_support, include_empty=True)
        has_items = size("items") > 0
        n_rows, n_itemsets = itemsets.agg(F.max("n_rows"), count_if(has_items)).first()
        return _DatasetOutcome(
            "ok",
            (n_rows or 0, n_itemsets),
            partial(write_itemsets, itemsets.where(has_items)),
        )

    def mine_all(dataset_paths: Sequence[str]) -> dict[str, _DatasetOutcome]:
        if archive is None:
            return _process_files(spark, dataset_paths, mine_one)
        return _mine_archive(archive.only(dataset_paths), min_support)

    validate_min_support(min_support)
    spark = requests.sparkSession
    pending = _pending(requests, "mine")
    responses = _write_results_and_respond(
        spark,
        pending,
        _process_datasets(_distinct_dataset_paths(pending), mine_all),
        MINING_RESULT_TEMPLATE,
        output_dir,
    )
    latest_by_name = {
        response.name: response for response in responses if response.is_ok
    }
    schema = f"{_RESPONSE_SCHEMA}, result_path string, n_rows bigint, n_itemsets bigint, is_current boolean"
    return create_local_dataframe(
        spark,
        [
            response.row(latest_by_name.get(response.name) is response)
            for response in responses
        ],
        schema,
    )


def _pending(requests: DataFrame, service: str) -> list[Row]:
    """Collect one service's requests in ID order. They are job metadata, so collecting to the driver is safe."""
    return sorted(
        requests.where(col("service") == service).collect(),
        key=lambda request: request.request_id,
    )


def _distinct_dataset_paths(requests: Iterable[Row]) -> list[str]:
    return sorted({request.dataset_path for request in requests})


def _process_datasets(
    dataset_paths: Sequence[str],
    work: Callable[[Sequence[str]], dict[str, _DatasetOutcome]],
) -> dict[str, _DatasetOutcome]:
    """Run ``work`` on all datasets as one batch to share scans. If the batch fails, retry each dataset separately."""
    try:
        return work(dataset_paths) if dataset_paths else {}
    except Exception as error:
        if len(dataset_paths) == 1:
            return {dataset_paths[0]: _DatasetOutcome.of_error(error)}
        logger.exception("Could not process the datasets %s together", dataset_paths)
    return {
        path: outcome
        for dataset_path in dataset_paths
        for path, outcome in _process_datasets([dataset_path], work).items()
    }


def _process_files(
    spark: SparkSession,
    paths: Sequence[str],
    work: Callable[[CsvTable], _DatasetOutcome],
) -> dict[str, _DatasetOutcome]:
    """Run ``work`` on each CSV path, guarding against outputs that would overwrite an input dataset."""

    def process_file(path: str) -> _DatasetOutcome:
        outcome = work(read_csv(spark, path))

        def write_safely(output_path: str) -> None:
            if any(
                is_inside(spark, input_path, output_path)
                for input_path in paths
                if outcomes[input_path].write
            ):
                raise ValueError(
                    f"Writing {output_path} would replace a requested dataset"
                )
            outcome.write(output_path)

        return replace(outcome, write=write_safely)

    non_empty_paths = list(filter(None, paths))
    outcomes = dict.fromkeys(
        paths, _DatasetOutcome("missing", reason="The request names no path")
    )
    outcomes.update(
        zip(
            non_empty_paths,
            _run_concurrently(
                spark, partial(_try_process, process_file), non_empty_paths
            ),
        )
    )
    return outcomes


def _try_process(
    work: Callable[..., _DatasetOutcome], source: CsvTable | str
) -> _DatasetOutcome:
    try:
        return work(source)
    except Exception as error:
        return _DatasetOutcome.of_error(error)


def _mine_archive(
    archive: LineArchive, min_support: float
) -> dict[str, _DatasetOutcome]:
    itemsets = mine_datasets(archive, min_support, include_empty=True)
    has_items = size("items") > 0
    counts = (
        itemsets.groupBy("dataset_path")
        .agg(F.max("n_rows"), count_if(has_items))
        .collect()
    )
    metrics_by_path = {
        dataset_path: (n_rows, n_itemsets)
        for dataset_path, n_rows, n_itemsets in counts
    }

    def build_outcome(dataset_path: str) -> _DatasetOutcome:
        dataset_itemsets = itemsets.where(
            has_items & (col("dataset_path") == dataset_path)
        )
        return _DatasetOutcome(
            "ok",
            metrics_by_path.get(dataset_path, (0, 0)),
            partial(write_itemsets, dataset_itemsets),
        )

    return {
        row.dataset_path: build_outcome(row.dataset_path)
        for row in archive.headers.rows.collect()
    }


def _write_results_and_respond(
    spark: SparkSession,
    requests: Sequence[Row],
    outcomes: Mapping[str, _DatasetOutcome],
    name_template: str,
    output_dir: str,
) -> list[_Response]:
    """Write the outputs of the ``ok`` requests and return a response for every request, in order."""
    responses = []
    responses_by_path = defaultdict(list)
    ascii_only = requires_ascii_names(spark, output_dir)
    for request in requests:
        name = name_template.format(
            **request.asDict(), stem=request.dataset_name.partition(".")[0]
        )
        responses.append(
            _Response(
                request.request_id,
                name,
                outcomes.get(request.dataset_path, _NOT_ARCHIVED_OUTCOME),
            )
        )
        if responses[-1].is_ok:
            responses_by_path[safe_join_path(output_dir, name, ascii_only)].append(
                responses[-1]
            )

    def write_latest(path: str) -> None:
        """Write only the latest output for ``path`` (last write wins), falling back to earlier ones on failure."""
        for response in reversed(responses_by_path[path]):
            try:
                response.outcome.write(path)
                break
            except Exception as error:
                response.outcome = _DatasetOutcome.of_error(error)

    _run_concurrently(spark, write_latest, responses_by_path)
    return responses


def _run_concurrently(spark: SparkSession, job: Callable, inputs: Iterable) -> list:
    """Run Spark jobs concurrently in a thread pool so that small datasets do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), job_input)
            for job_input in inputs
        ]
        return [future.result() for future in futures]
