"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import export_dir, make_df

# Names that the operators use for intermediate columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "key _key __key _place _ranges _result _fields _mixed row size range doc variant term count hash weight label "
    "segment statistics stretch offset before _salt digest a.b"
).split() + ["two words"]


def make_documents(
    spark: SparkSession, rows: list, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions from (doc_id, text) tuples."""
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of the ``CONFLICTING_COLUMNS``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the collected rows still contain the values added by ``with_conflicting_columns``."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = "ba ko ri mu ten sal vo ne di gru wa pel fo zi hu an é ö".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def read_corpus_table(name: str, dataset: str = "sf0.01") -> list[dict]:
    """Read the rows of a table from the shared test corpus."""
    return pq.read_table(f"{export_dir(dataset)}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits in which two 64-bit values differ."""
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    """Return sorted, distinct signed fingerprints: singletons and clusters, some around boundary bit patterns."""
    rng = random.Random(0)
    values = {rng.getrandbits(64) for _ in range(200)}
    for centre in (0, 2**63, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(60):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            )
    return sorted(value - (value >> 63 << 64) for value in values)
