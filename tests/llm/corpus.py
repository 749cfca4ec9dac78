"""Helpers for small test corpora. All text is synthetic, and garbled text is intentional."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "an",
    "ble",
    "cor",
    "di",
    "é",
    "fu",
    "ing",
    "ka",
    "lo",
    "mü",
    "ne",
    "or",
    "tion",
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "_carried_0",
    "identity",
    "kept",
    "size",
    "copy",
    "n_tokens",
    "_salt",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic nonsense text with twelve words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, blanks, very long text, duplicates, reused IDs and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, generate_text(9004, 30_000)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9006, 80)),
        (None, generate_text(9007, 60)),
        (None, generate_text(9005, 70)),
        (None, None),
        (-1, "𝒳 😀😀 naïve café  Ωmega 漢字 漢字\x00 <|endoftext|> it's  \n\n 12,5%"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples, adding `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*(columns or "*")).collect()))


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs with nulls first."""
    return float("-inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
