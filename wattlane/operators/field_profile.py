"""Which fields and value types the raw records hold, whether or not any schema names them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.operators.parse import JSON_OPTIONS

_STRICT = {k: v for k, v in JSON_OPTIONS.items() if k.startswith("allow")}


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null") \
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")


def _fields(entries: Column, prefix: str = "") -> Column:
    """Name and type of each key of an object. Of a repeated key, the last value counts."""
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.transform(last, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("field"), _json_type(e["value"]).alias("json_type")))


def raw_field_profile(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """Per field and JSON type: the lines and sites that have it, and when the first of their files landed.

    Lines that aren't one JSON object are left out. Keys of request revisions are listed as
    ``userInputs[].<key>``. Values are read as variants, so nothing needs to be known of them before. Counts are
    added up per file first, so the listing joins one row per file and field.
    """
    # As the one element of an array, so that text after the object doesn't go unnoticed.
    objects = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<map<string,variant>>", _STRICT)
    records = scanned.select("site", "file_name", objects.alias("all")).filter("size(all) = 1 and all[0] is not null") \
        .select("site", "file_name", F.map_entries(F.col("all")[0]).alias("entries"))
    inputs = F.filter("entries", lambda e: e["key"] == "userInputs")
    revisions = F.expr("try_cast(get(inputs, size(inputs) - 1).value as array<variant>)")
    maps = F.transform("revisions", lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), v.try_cast("map<string,variant>")))
    nested = F.flatten(F.transform(F.filter(maps, lambda m: m.isNotNull()), lambda m: _fields(F.map_entries(m), "userInputs[].")))
    found = records.withColumn("inputs", inputs).withColumn("revisions", revisions) \
        .select("site", "file_name", F.explode(F.array_distinct(F.concat(
            _fields(F.col("entries")), F.coalesce(nested, F.array().cast("array<struct<field:string,json_type:string>>"))))).alias("f"))
    per_file = found.groupBy("f.field", "f.json_type", "site", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.join(files.select("site", "file_name", "landed_at"), ["site", "file_name"], "left") \
        .groupBy("field", "json_type").agg(F.sum("lines").alias("lines"), F.count_distinct("site").alias("sites"),
                                           F.min("landed_at").alias("first_landed_at"))
