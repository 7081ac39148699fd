"""Provider deliveries: whole JSON documents that hold player records in a list or an envelope.

A document is parsed once into a ``VARIANT``, so its form need not be known before; the records come out
as the JSON texts that the provider operators read one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys under which an envelope may hold its records, in order of preference.
ENVELOPE_KEYS = ("data", "results", "items", "player_stats")


def delivery_records(deliveries: DataFrame) -> DataFrame:
    """``source_file``, ``received_at``, ``record`` for every element of the deliveries' lists.

    ``content`` is a JSON list, or an object with the list under one of ``ENVELOPE_KEYS``; of several the first
    that isn't empty counts.  Elements that aren't objects come out as they are, for the provider operators to set
    aside.  Content that is not JSON, or holds no list, gives no rows.
    """
    lists = ", ".join(f"try_variant_get(content, '{path}', 'array<variant>')" for path in ("$", *(f"$.{key}" for key in ENVELOPE_KEYS)))
    parsed = deliveries.selectExpr("source_file", "received_at", "try_parse_json(content) AS content")
    elements = parsed.selectExpr(
        "source_file", "received_at", f"explode(try_element_at(filter(array({lists}), x -> size(x) > 0), 1)) AS element"
    )
    return elements.selectExpr("source_file", "received_at", "coalesce(to_json(element), 'null') AS record")


def delivery_report(deliveries: DataFrame, records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per delivery: elements, those mapped to a player and a match, the others, and the lines they make.

    ``resolved`` are the records' rows that have a match.
    """
    mapped = resolved.where("player_name IS NOT NULL").groupBy("source_file").agg(
        F.count("*").alias("mapped"), F.count_distinct("match_id", "player_id").alias("lines")
    )
    counts = records.groupBy("source_file").agg(F.count("*").alias("records"))
    joined = deliveries.select("source_file").distinct().join(counts, "source_file", "left").join(mapped, "source_file", "left")
    found = joined.na.fill(0, ["records", "mapped", "lines"])
    return found.select("source_file", "records", "mapped", (F.col("records") - F.col("mapped")).alias("skipped"), "lines")
