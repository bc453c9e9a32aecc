"""JSON text that must be one complete object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_whole_object(frame: DataFrame, name: str, text: Column, schema: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """``frame`` and ``name``: ``text`` as a struct of ``schema``, or null unless it is exactly one JSON object.

    The text is parsed inside a wrapping object that ends with a marker, as a field and again as
    an array's element. Truncated text, trailing text, a second object or single quotes break one
    of the two, so the marker is missing.

    The result comes out of a generator, which the optimiser does not repeat for each use of a field: every
    text is parsed once however many fields are read.
    """
    wrapped = F.from_json(F.concat(F.lit('{"object":'), text, F.lit(',"element":['), text, F.lit('],"complete":1}')),
                          f"object STRUCT<{schema}>, complete INT",
                          {"allowSingleQuotes": "false", **(options or {})})
    parsed = frame.select("*", F.explode(F.array(F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), wrapped))).alias("_parsed"))
    return parsed.withColumn(name, F.when(F.col("_parsed.complete") == 1, F.col("_parsed.object"))).drop("_parsed")
