"""Clustering and frequent-itemset mining on Spark for tables with mixed numeric and categorical columns."""

from tabsift.operators.cleaning import trim_cells
from tabsift.operators.clustering.kmeans import fit_kmeans
from tabsift.operators.clustering.kmodes import fit_kmodes
from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.encoding import (
    Encoding,
    encode_complete_rows,
    encode_table,
    learn_encoding,
)
from tabsift.operators.features import assemble_vectors, minmax_scale, one_hot_encode
from tabsift.operators.mining.baskets import list_baskets, table_baskets
from tabsift.operators.mining.frequent import format_itemsets, frequent_itemsets
from tabsift.operators.mining.rules import association_rules
from tabsift.operators.profiling import CellProfile
from tabsift.operators.projection import plot_axes
from tabsift.plans.cluster_job import cluster_csv, cluster_table
from tabsift.plans.mine_job import mine_csv, mine_table, write_itemsets
from tabsift.plans.saved_model import ClusterModel
from tabsift.session import build_session
from tabsift.sources.csv_files import read_csv, write_csv
from tabsift.sources.line_archive import LineArchive

__all__ = [
    "CellProfile",
    "ClusterModel",
    "Encoding",
    "LineArchive",
    "Prototypes",
    "assemble_vectors",
    "association_rules",
    "build_session",
    "cluster_csv",
    "cluster_table",
    "encode_complete_rows",
    "encode_table",
    "fit_kmeans",
    "fit_kmodes",
    "format_itemsets",
    "frequent_itemsets",
    "learn_encoding",
    "list_baskets",
    "mine_csv",
    "mine_table",
    "minmax_scale",
    "one_hot_encode",
    "plot_axes",
    "read_csv",
    "table_baskets",
    "trim_cells",
    "write_csv",
    "write_itemsets",
]
