"""Column layout of the daily event file and of the derived layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 fields of a daily event file, in file order, with their types.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("global_event_id", "bigint"),
    ("day", "int"),
    ("month_year", "int"),
    ("year", "int"),
    ("fraction_date", "double"),
    ("actor1_code", "string"),
    ("actor1_name", "string"),
    ("actor1_country_code", "string"),
    ("actor1_known_group_code", "string"),
    ("actor1_ethnic_code", "string"),
    ("actor1_religion1_code", "string"),
    ("actor1_religion2_code", "string"),
    ("actor1_type1_code", "string"),
    ("actor1_type2_code", "string"),
    ("actor1_type3_code", "string"),
    ("actor2_code", "string"),
    ("actor2_name", "string"),
    ("actor2_country_code", "string"),
    ("actor2_known_group_code", "string"),
    ("actor2_ethnic_code", "string"),
    ("actor2_religion1_code", "string"),
    ("actor2_religion2_code", "string"),
    ("actor2_type1_code", "string"),
    ("actor2_type2_code", "string"),
    ("actor2_type3_code", "string"),
    ("is_root_event", "int"),
    ("event_code", "string"),
    ("event_base_code", "string"),
    ("event_root_code", "string"),
    ("quad_class", "int"),
    ("goldstein_scale", "double"),
    ("num_mentions", "int"),
    ("num_sources", "int"),
    ("num_articles", "int"),
    ("avg_tone", "double"),
    ("actor1_geo_type", "int"),
    ("actor1_geo_full_name", "string"),
    ("actor1_geo_country_code", "string"),
    ("actor1_geo_adm1_code", "string"),
    ("actor1_geo_lat", "double"),
    ("actor1_geo_long", "double"),
    ("actor1_geo_feature_id", "string"),
    ("actor2_geo_type", "int"),
    ("actor2_geo_full_name", "string"),
    ("actor2_geo_country_code", "string"),
    ("actor2_geo_adm1_code", "string"),
    ("actor2_geo_lat", "double"),
    ("actor2_geo_long", "double"),
    ("actor2_geo_feature_id", "string"),
    ("action_geo_type", "int"),
    ("action_geo_full_name", "string"),
    ("action_geo_country_code", "string"),
    ("action_geo_adm1_code", "string"),
    ("action_geo_lat", "double"),
    ("action_geo_long", "double"),
    ("action_geo_feature_id", "string"),
    ("date_added", "int"),
    ("source_url", "string"),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_TYPES: dict[str, str] = dict(EVENT_FIELDS)

# Fields that a loadable line must fill.
REQUIRED_FIELDS = ["global_event_id", "day", "month_year", "year", "fraction_date", "date_added", "source_url"]

# The five numeric measures of an event.
MEASURES = ["goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone"]

# Code columns whose values are decoded into a description, in description order.
ACTOR_CODE_COLUMNS = [
    "actor1_code", "actor1_known_group_code", "actor1_type1_code",
    "actor2_code", "actor2_known_group_code", "actor2_type1_code",
]
EVENT_CODE_COLUMN = "event_code"
DESCRIPTION_CODE_COLUMNS = ACTOR_CODE_COLUMNS + [EVENT_CODE_COLUMN]

_SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def event_struct() -> T.StructType:
    """The typed 58-field schema of one event row."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in EVENT_FIELDS])


def bronze_struct() -> T.StructType:
    """Event fields plus the file they came from."""
    return T.StructType(event_struct().fields + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("file_date", T.DateType(), True),
    ])
