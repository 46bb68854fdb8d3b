"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import frame

# Column names the operators use internally, added to test inputs to expose name collisions.
COLLIDING_COLUMNS = (
    *(
        "score",
        "size",
        "count",
        "key",
        "row",
        "part",
        "piece",
        "length",
        "offset",
        "labels",
        "label",
        "recipe",
    ),
    *(
        "target",
        "digest",
        "original",
        "hood",
        "copies",
        "document",
        "dropped_id",
        "kept",
        "_salt",
        "_range",
    ),
)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_colliding_columns(frame(spark, "doc_id long, text string", rows))


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ren tu sa vo den"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
