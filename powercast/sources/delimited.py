"""Landed delimited text files: period-keyed CSV tables and SDMX-CSV extracts.

Feature and target sheets arrive as CSV with a header (``;``-separated in
the modelling exports, ``,`` in statistical extracts).  They are read with
the declared schema of the matching table, so no schema is inferred over a
large landing folder, and a header that does not name the declared columns
fails the read instead of silently shifting values.

Statistical offices publish SDMX-CSV: one observation per line, columns
named by dimension id (``REF_AREA``, ``TIME_PERIOD``, ``OBS_VALUE`` ...),
optionally with labels (``REF_AREA: Reference area`` in the header and
``FRA: France`` in the cells).  ``read_sdmx_csv`` maps such an extract onto
the ``macro_observations`` table by header name, so downloaded extracts feed
the same GDP jobs as the curated table.  ``read_gdp_extracts`` reads the two
kinds of GDP extracts without a word of their codes changed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powercast.sources.tables import SCHEMAS

# SDMX-CSV dimension and attribute ids, and the macro_observations column
# each one fills.
SDMX_COLUMNS = {
    "REF_AREA": "ref_area",
    "MEASURE": "measure",
    "SCENARIO": "scenario",
    "TIME_PERIOD": "time_period",
    "OBS_VALUE": "obs_value",
    "UNIT_MULT": "unit_mult",
    "OBS_STATUS": "obs_status",
    "LAST_UPDATE": "last_update",
}
# Other names of the area column, the first one found counts.
AREA_COLUMNS = ("REF_AREA", "LOCATION", "COUNTRY")
# Columns whose cells hold a code, with or without a label after it.
CODED = {"ref_area", "measure", "scenario", "time_period", "unit_mult", "obs_status"}


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = ";") -> DataFrame:
    """Read a delimited file (or folder of files) with a header as ``table``.

    The header must name the table's declared columns; a malformed row fails
    the job rather than turning into NULLs.
    """
    return (spark.read.schema(SCHEMAS[table])
            .option("header", True).option("sep", sep)
            .option("mode", "FAILFAST").option("enforceSchema", False)
            .csv(path))


def _code(c: Column) -> Column:
    """The code part of an SDMX cell: ``FRA: France`` -> ``FRA``."""
    return F.nullif(F.trim(F.split(c, ":", 2).getItem(0)), F.lit(""))


def _columns_by_id(headers: list[str]) -> dict[str, str]:
    """Header of each dimension id; a code column comes before its label column.

    Spark numbers headers that differ only in case (``SCENARIO``, ``Scenario``).
    """
    found: dict[str, str] = {}
    for header in sorted(headers, key=lambda h: h.split(":", 1)[0].isupper()):
        found[header.split(":", 1)[0].strip().rstrip("0123456789").upper()] = header
    area = next((a for a in AREA_COLUMNS if a in found), None)
    period = next((p for p in ("TIME_PERIOD", "TIME") if p in found), None)
    return found | ({"REF_AREA": found[area]} if area else {}) | ({"TIME_PERIOD": found[period]} if period else {})


def read_sdmx_csv(spark: SparkSession, path: str, sep: str = ",",
                  measure: str | None = None) -> DataFrame:
    """Read an SDMX-CSV extract as ``macro_observations`` rows.

    Columns are found by their SDMX id whatever their order and label;
    columns the extract lacks (an observed series has no scenario) are NULL.
    ``measure`` fills the measure for extracts that hold a single one and do
    not carry the column.
    """
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    by_id = _columns_by_id(raw.columns)
    for wanted in ("REF_AREA", "TIME_PERIOD"):
        if wanted not in by_id:
            raise ValueError(f"the extract has no column {wanted}: {', '.join(raw.columns)}")
    schema = SCHEMAS["macro_observations"]
    cols = []
    for sdmx_id, name in SDMX_COLUMNS.items():
        target = schema[name].dataType
        if sdmx_id in by_id:
            cell = F.col(f"`{by_id[sdmx_id]}`")
            cell = _code(cell) if name in CODED else F.nullif(F.trim(cell), F.lit(""))
            if name == "last_update":
                cell = F.to_timestamp(cell)
            value = cell.cast(target)
        elif name == "measure" and measure is not None:
            value = F.lit(measure)
        else:
            value = F.lit(None).cast(target)
        cols.append(value.alias(name))
    return raw.select(*cols)


def _extract(spark: SparkSession, path: str, **columns: str) -> DataFrame:
    """Text cells of an extract's named columns, as they stand; a missing one is an error.

    Cells may hold commas, quotes (doubled) and line breaks, so a file is read by
    one task; a large extract should land as several files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    raw = reader.csv(path)
    if not any(h[-1:].isdecimal() for h in raw.columns):
        # all files of a folder must have the same header; numbered names cannot be compared
        raw = reader.option("enforceSchema", False).csv(path)
    picked = []
    for name, header in columns.items():
        # Spark numbers headers that differ only in case; a label may follow the id
        found = [h for h in raw.columns if re.fullmatch(rf"{header}\d*(:.*)?", h, re.DOTALL)]
        if not found and name != "last_update":
            raise ValueError(f"the extract has no column {header}: {', '.join(raw.columns)}")
        picked.append((F.col("`" + found[0].replace("`", "``") + "`") if found else F.lit(None).cast("string")).alias(name))
    return raw.select(*picked)


def read_gdp_extracts(spark: SparkSession, observations: str, projections: str) -> DataFrame:
    """Landed GDP observations and projections as one feed in euros.

    Observations come in millions of euros by ``REF_AREA``, projections in euros
    by ``Country`` and ``Scenario``.  Columns are found by name.  One row per
    distinct (area_code, scenario, year, gdp, last_update): every release stays,
    and the scenario is NULL for observations.
    """
    common = {"year": "TIME_PERIOD", "gdp": "OBS_VALUE", "last_update": "LAST_UPDATE"}
    seen = _extract(spark, observations, area_code="REF_AREA", **common).select(
        "area_code", F.lit(None).cast("string").alias("scenario"), "year",
        (_number("gdp") * 1e6).alias("gdp"), "last_update")
    ahead = _extract(spark, projections, area_code="Country", scenario="Scenario", **common).select(
        "area_code", F.lower(F.trim("scenario")).alias("scenario"), "year", _number("gdp").alias("gdp"), "last_update")
    both = seen.unionByName(ahead)
    return both.select("area_code", "scenario", F.nullif(F.trim("year"), F.lit("")).cast("int").alias("year"), "gdp",
                       F.to_timestamp(F.nullif(F.trim("last_update"), F.lit(""))).alias("last_update")).distinct()


def _number(name: str) -> Column:
    return F.nullif(F.trim(name), F.lit("")).cast("double")
