"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Leading and   trailing  ",
    "it's we'll I'M 12345 3.14 ?!…",
    "no\xa0break \xa0 wide\u3000 space\u2028 \u2003x\x85 y\x1c z\u200b w",
    "▁ marked▁ ▁words ▁▁ x",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "Größe ÉCOLE İstanbul ſ \u212a señor",
    "日本語 の テキスト 한국어 नमस्ते 👩\u200d👧 🙂",
    "nul\x00inside nul\x00 nul",
    "lines\n\n\nwith \n gaps\r\n\tand tabs \t",
    "x" * 30_000,
    "word " * 20_000,
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame whose data is held in the JVM."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(spark, list(enumerate(texts))).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.select("*", *[lit("theirs").alias(name) for name in names])


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``length`` words from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return words


def split_on_whitespace(text: str | None) -> list[str]:
    """Split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read columns of a shared test table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the executed plan contains a Python or RDD operator."""
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df)))
