"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and gets what the stage before kept; what it returns is written as
Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.llm.common import table, written
from pitchside.llm.decontamination import drop_contaminated
from pitchside.llm.line_dedup import drop_repeated_lines
from pitchside.llm.packing import pack_corpus
from pitchside.llm.quality import keep_good
from pitchside.llm.simhash import keep_one_of_each

STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_contaminated),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the table ``documents`` under ``root`` through all stages."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
