"""Column definitions and loaders for the insurance tables, shared across queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.encoding import EncodedTable, encode_complete_rows
from tabsift.operators.mining.baskets import Baskets, list_baskets, table_baskets
from tabsift.sources.line_archive import LineArchive
from tabsift.sources.tables import read_table

MEMBER_COLUMNS = (
    "age",
    "gender",
    "bmi",
    "blood_pressure",
    "diabetic",
    "children",
    "smoker",
    "region",
    "premium",
)
MEMBER_NUMERIC_COLUMNS = ("age", "bmi", "blood_pressure", "children", "premium")
MEMBER_CATEGORICAL_COLUMNS = ("gender", "diabetic", "smoker", "region")
MEMBER_ITEM_COLUMNS = ("gender", "diabetic", "children", "smoker", "region")
CLAIM_ITEM_COLUMNS = ("care_type", "channel", "network", "diagnosis", "outcome")
LAB_READING_COLUMNS = (
    "glucose",
    "cholesterol",
    "triglycerides",
    "creatinine",
    "heart_rate",
    "base_excess",
    "bone_score",
    "dilution",
)
QUESTION_COLUMNS = tuple(f"q{number:02d}" for number in range(1, 21))
ANSWER_COLUMNS = ("sleep_hours", *QUESTION_COLUMNS)

# A member's latest update is the last row when sorted ascending by these columns.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")
UPDATE_ORDER_SCHEMA = "changed_at timestamp_ntz, update_id bigint"


def load_line_archive(spark: SparkSession, data_dir: str) -> LineArchive:
    """Load the raw lines of all source CSV files."""
    return LineArchive(read_table(spark, data_dir, "csv_lines"))


def load_complete_members(spark: SparkSession, data_dir: str) -> EncodedTable:
    """Load and encode the members with finite values in all five numeric columns."""
    return encode_complete_rows(
        read_table(spark, data_dir, "members"),
        MEMBER_COLUMNS,
        MEMBER_CATEGORICAL_COLUMNS,
    )


def load_members_and_personas(
    spark: SparkSession, data_dir: str
) -> tuple[EncodedTable, Prototypes]:
    """Load the complete members and the analyst-defined personas, using the same encoding for both."""
    members = load_complete_members(spark, data_dir)
    return members, Prototypes.encode(
        read_table(spark, data_dir, "personas"), "persona_id", members.encoding
    )


def load_segmented_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete members, with each member's nearest persona in the ``cluster`` column."""
    members, personas = load_members_and_personas(spark, data_dir)
    return personas.assign(members.rows)


def load_complete_panels(spark: SparkSession, data_dir: str) -> EncodedTable:
    """Load and encode the lab panels whose readings are all finite."""
    return encode_complete_rows(
        read_table(spark, data_dir, "lab_panels"), LAB_READING_COLUMNS
    )


def load_claim_baskets(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> Baskets:
    """Load baskets of claim attributes from all claim rows, including duplicates."""
    return table_baskets(
        read_table(spark, data_dir, "claims"), CLAIM_ITEM_COLUMNS, keep
    )


def load_service_baskets(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> Baskets:
    """Load baskets of billed services from all claim rows, including duplicates."""
    return list_baskets(read_table(spark, data_dir, "claims"), "services", keep)


def load_answer_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Load baskets of answers from all surveys."""
    return table_baskets(read_table(spark, data_dir, "surveys"), ANSWER_COLUMNS)
