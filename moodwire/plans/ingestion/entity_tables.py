"""Typed tables of the themes, locations, persons and organizations mentioned in articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    get,
    isnull,
    left,
    length,
    size,
    split,
    substring_index,
    trim,
    when,
)

from moodwire.functions.parsing import read_float, read_int
from moodwire.functions.themes import clean_codes, split_entries
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import GKG
from moodwire.workspace import make_unique_path

# Source list column for each entity kind.
ENTITY_LIST_COLUMNS = {
    "theme": "theme_codes_with_offsets",
    "location": "locations_with_offsets",
    "person": "persons_with_offsets",
    "organization": "organizations_with_offsets",
}
# The "#"-delimited fields of a location entry.
LOCATION_FIELDS = (
    "type name country_code region district latitude longitude feature offset".split()
)
ARTICLE_COLUMNS = ("record_id", "document_identifier")
LOADED, QUARANTINE = "loaded", "quarantine"


def explode_entities(lines: DataFrame) -> DataFrame:
    """Explode the four entity lists of each distinct line into one row per entry with a ``status``.

    Rejected entries keep their unparsed text in ``entity_name``.
    """
    kind, entry = col("entity_kind"), col("piece")
    is_location = kind == "location"

    def get_field(name: str) -> Column:
        return get("items", LOCATION_FIELDS.index(name))

    after_comma = substring_index(entry, ",", -1)
    before_comma = left(entry, length(entry) - length(after_comma) - 1)
    name = when(is_location, get_field("name")).when(
        kind == "theme", clean_codes(before_comma)
    )
    is_well_formed = when(is_location, size("items") == len(LOCATION_FIELDS))
    status = (
        when(~is_well_formed.otherwise(entry.contains(",")), "malformed")
        .when(col("name") == "", "no_name")
        .when(isnull("offset"), "bad_offset")
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return (
        GKG.parse_distinct(lines, *ARTICLE_COLUMNS, *ENTITY_LIST_COLUMNS.values())
        .toDF(*ARTICLE_COLUMNS, *ENTITY_LIST_COLUMNS)
        .unpivot(
            list(ARTICLE_COLUMNS), list(ENTITY_LIST_COLUMNS), "entity_kind", "list"
        )
        .select(*ARTICLE_COLUMNS, kind, explode(split_entries("list")).alias("piece"))
        .withColumn("piece", trim(entry))
        .filter(entry != "")
        .withColumn("items", when(is_location, split(entry, "#")))
        .withColumn("name", trim(name.otherwise(before_comma)))
        .withColumn(
            "offset",
            read_int(when(is_location, get_field("offset")).otherwise(after_comma)),
        )
        .withColumn("status", status)
        .select(
            *ARTICLE_COLUMNS,
            kind,
            when(is_loaded, col("name")).otherwise(entry).alias("entity_name"),
            when(is_loaded, col("offset")).alias("char_offset"),
            when(is_loaded, get_field("country_code")).alias("country_code"),
            when(is_loaded, read_float(get_field("latitude"))).alias("latitude"),
            when(is_loaded, read_float(get_field("longitude"))).alias("longitude"),
            "status",
        )
    )


def gkg_entity_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the archived article lines into one table per entity kind, plus a quarantine table.

    All tables are written in one pass to ``entities/table=NAME``, overwriting any previous run.
    """
    entities = explode_entities(read_archive(spark, data_dir, GKG))
    table_name = when(col("status") == LOADED, col("entity_kind")).otherwise(QUARANTINE)
    path = f"{output_dir or make_unique_path(spark, 'tables')}/entities"
    entities.withColumn("table", table_name).write.parquet(
        path, "overwrite", partitionBy="table"
    )
    return spark.read.schema(entities.schema).parquet(path).select(entities.columns)
