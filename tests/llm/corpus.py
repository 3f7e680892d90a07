"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql.functions import lit

from tabsift.sources.tables import create_local_dataframe

SYLLABLES = "ba be bi do du fa fé ga ke ko la li mo mü na ne ño pa ri ro sa se ta tu va wi zo".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row kept n_words spans pattern_spans masked_text fingerprint component_id text_hash score predicted label owner "
    "data start length ids words hash host path rule verdict best cut n_items n_staying n_bytes _salt a.b"
).split()


def generate_text(n_words, seed):
    """Generate random pseudo-words. Texts with different seeds rarely share a word trigram."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame of (doc_id, text)."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def edge_case_rows():
    """Return rows covering null and empty values, a very long text, duplicate rows, a duplicate ID and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text(70_000, "long")),
        (904, generate_text(60, "twice")),
        (904, generate_text(60, "twice")),
        (905, generate_text(60, "one")),
        (905, generate_text(60, "other")),
        (None, generate_text(60, "unnamed")),
        (None, None),
        (-(2**63), "x"),
        (2**40, "ÉCOLE École 𝔘𝔫𝔦 \x00 a b\vc"),
    ]


def with_conflicting_columns(df):
    """Add a constant string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(result_df, output_columns):
    """Assert that each of `CONFLICTING_COLUMNS` appears once and only ``output_columns`` were overwritten."""
    assert sorted(
        name for name in result_df.columns if name in CONFLICTING_COLUMNS
    ) == sorted(CONFLICTING_COLUMNS)
    row = result_df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        output_columns
    )
