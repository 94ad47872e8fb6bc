"""Column names and schemas shared by the jobs.

Metrics are held as one ``array<int>`` of 90 values, colour-major: six bottom
colours, each with 15 targets (cross, four single slots, six slot pairs and
four slot triples).  ``metric_index`` gives the 0-based position of a named
metric such as ``W_BL_BR``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .geometry import COLOURS, SLOTS

# Targets in metric order: cross, then slot combinations of size 1, 2 and 3.
TARGETS = [
    "C",
    "BL", "BR", "FR", "FL",
    "BL_BR", "BL_FR", "BL_FL", "BR_FR", "BR_FL", "FR_FL",
    "BL_BR_FR", "BL_BR_FL", "BL_FR_FL", "BR_FR_FL",
]
SINGLE_TARGETS = TARGETS[1:5]
PAIR_TARGETS = TARGETS[5:11]
TRIPLE_TARGETS = TARGETS[11:15]
METRIC_NAMES = [f"{c}_{t}" for c in COLOURS for t in TARGETS]
N_METRICS = len(METRIC_NAMES)
LEVELS = ["C", "XC", "XXC", "XXXC"]

# Grid column headers of the solver page, in colour order.
GRID_COLUMNS = ["None", "z2", "z'", "z", "x'", "x"]

# Events whose scrambles are solved with the 3x3 method.
SOLVED_EVENTS = ["333", "333bf", "333oh", "333ft", "333fm", "333mbf"]
MULTI_EVENT = "333mbf"

# Declared text widths of the target table.
TEXT_WIDTHS = {"competition_id": 32, "event_id": 6, "round_type_id": 1, "group_id": 3}


def metric_index(name: str) -> int:
    return METRIC_NAMES.index(name)


def target_index(target: str) -> int:
    return TARGETS.index(target)


EXPORT_COLUMNS = [
    "id", "scramble", "competition_id", "event_id", "round_type_id",
    "group_id", "is_extra", "scramble_num",
]
META_COLUMNS = EXPORT_COLUMNS[2:]

EXPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scramble", T.StringType()),
    T.StructField("competition_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("round_type_id", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("is_extra", T.ByteType()),
    T.StructField("scramble_num", T.IntegerType()),
])

# The export as read back from CSV: id kept as text.
EXPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())] + list(EXPORT_SCHEMA.fields[1:])
)

METRICS_TYPE = T.ArrayType(T.IntegerType())

ENRICHED_SCHEMA = T.StructType(
    list(EXPORT_SCHEMA.fields) + [T.StructField("metrics", METRICS_TYPE)]
)

# Flat 98-column layout of the enriched table in files.
ENRICHED_FLAT_SCHEMA = T.StructType(
    list(EXPORT_SCHEMA.fields)
    + [T.StructField(name, T.IntegerType()) for name in METRIC_NAMES]
)

__all__ = [
    "TARGETS", "SINGLE_TARGETS", "PAIR_TARGETS", "TRIPLE_TARGETS", "METRIC_NAMES",
    "N_METRICS", "LEVELS", "GRID_COLUMNS", "SOLVED_EVENTS", "MULTI_EVENT",
    "TEXT_WIDTHS", "EXPORT_COLUMNS", "META_COLUMNS", "EXPORT_SCHEMA",
    "EXPORT_TEXT_SCHEMA", "METRICS_TYPE", "ENRICHED_SCHEMA", "ENRICHED_FLAT_SCHEMA",
    "COLOURS", "SLOTS", "metric_index", "target_index",
]
