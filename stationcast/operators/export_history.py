"""Change tracking across a station's deliveries: file revisions and site relocations.

The data can be skewed: one station may send a large share of all files, and a file may be
redelivered any number of times. Deliveries are therefore ordered with `with_row_numbers` and
compared with adjacent ones through a self-join on position, instead of one window per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import prevent_filter_pushdown, materialize
from stationcast.functions.parsing import parse_decimal_comma
from stationcast.operators.joins import lookup_join
from stationcast.operators.ranking import with_row_numbers, with_running_totals
from stationcast.schema import MEASUREMENTS
from stationcast.sources.exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    is_loadable,
    parse_exports,
    split_sections,
)

# Deliveries with the same key are versions of the same file.
FILE_KEY = ("station_id", "file_name")
DELIVERY_ORDER = ("received_at", "export_id")

# Preamble keys for the station's coordinates.
SITE_KEYS = {
    "latitude": "LATITUDE:",
    "longitude": "LONGITUDE:",
    "altitude": "ALTITUDE:",
}

# Bit flags marking which of the two compared files contains a reading.
_EARLIER, _LATER, _BOTH = 1, 2, 3
_REVISION_KEY = ("export_id", "previous_export_id", "station_id")


def diff_revisions(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Count the added, removed, changed and unchanged timestamps in each loadable redelivery.

    A timestamp counts as changed if its set of readings differs between the two files. Only files
    involved in a revision are parsed, and each is parsed once.
    """
    pairs = materialize(_find_redeliveries(deliveries, fmt))
    files = lookup_join(
        deliveries,
        _assign_revision_roles(pairs),
        ["export_id"],
        lookup_rows=2 * pairs.count(),
    )
    parsed = parse_exports(files, ["roles"], fmt)
    readings = parsed.select(F.inline("roles"), "obs_ts", *MEASUREMENTS)

    # A revision has at most two files, so all three aggregations can share one shuffle by revision.
    timestamp_diffs = (
        readings.repartition("revision")
        .groupBy("revision", "obs_ts", *MEASUREMENTS)
        .agg(F.bit_or("side").alias("sides"))
        .groupBy("revision", "obs_ts")
        .agg(
            F.bit_or("sides").alias("sides"),
            F.every(F.col("sides") == _BOTH).alias("same"),
        )
    )
    change_conditions = {
        "added": F.col("sides") == _LATER,
        "removed": F.col("sides") == _EARLIER,
        "changed": (F.col("sides") == _BOTH) & ~F.col("same"),
        "unchanged": F.col("same"),
    }
    counts = timestamp_diffs.groupBy(F.col("revision").alias("export_id")).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in change_conditions.items()
        )
    )
    return pairs.join(counts, "export_id", "left").fillna(0, list(change_conditions))


def _find_redeliveries(deliveries: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Pair loadable deliveries with the previous loadable version's id, omitting first versions."""
    loadable = split_sections(deliveries, fmt).filter(is_loadable())
    delivery_keys = materialize(loadable.select(*FILE_KEY, *DELIVERY_ORDER))
    versions = with_row_numbers(delivery_keys, FILE_KEY, DELIVERY_ORDER, "position")
    previous_versions = versions.select(
        *FILE_KEY,
        (F.col("position") + 1).alias("position"),
        F.col("export_id").alias("previous_export_id"),
    )
    return versions.join(previous_versions, [*FILE_KEY, "position"]).select(
        *_REVISION_KEY
    )


def _assign_revision_roles(pairs: DataFrame) -> DataFrame:
    """Collect each file's `roles`: later side of one revision, earlier side of the next, or both."""

    def assign_role(id_column: str, side: int) -> DataFrame:
        role = F.struct(F.col("export_id").alias("revision"), F.lit(side).alias("side"))
        return pairs.select(F.col(id_column).alias("export_id"), role.alias("role"))

    roles = assign_role("export_id", _LATER).unionByName(
        assign_role("previous_export_id", _EARLIER)
    )
    return roles.groupBy("export_id").agg(F.collect_list("role").alias("roles"))


def get_latest_sites(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Return each station's site from the latest export preamble with complete coordinates."""
    latest = F.max(F.struct(*DELIVERY_ORDER, *SITE_KEYS)).alias("latest")
    stations = _extract_sites(deliveries, fmt).groupBy("station_id").agg(latest)
    return stations.select("station_id", *(f"latest.{name}" for name in SITE_KEYS))


def build_site_history(
    deliveries: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> DataFrame:
    """Build an SCD Type 2 history per station, merging consecutive exports with the same site."""
    sites = materialize(_extract_sites(deliveries, fmt))
    exports = with_running_totals(
        sites.withColumn("files", F.lit(1)), ["station_id"], DELIVERY_ORDER, ["files"]
    ).withColumnRenamed("files_so_far", "position")
    previous_sites = exports.select(
        "station_id", (F.col("position") + 1).alias("position"), *SITE_KEYS
    )
    site_changes = exports.join(previous_sites, previous_sites.columns, "left_anti")

    versions = with_row_numbers(
        site_changes, ["station_id"], ["position"], "version_no"
    )
    next_versions = versions.select(
        "station_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("received_at").alias("valid_to"),
        F.col("position").alias("next_position"),
    )
    end_position = F.coalesce("next_position", F.col("files_total") + 1)
    return versions.join(next_versions, ["station_id", "version_no"], "left").select(
        "station_id",
        F.col("version_no").cast("int"),
        *SITE_KEYS,
        F.col("received_at").alias("valid_from"),
        "valid_to",
        (end_position - F.col("position")).alias("exports"),
    )


def _extract_sites(deliveries: DataFrame, fmt: ExportFormat) -> DataFrame:
    coordinates = [
        _parse_preamble_number(key, fmt).alias(name) for name, key in SITE_KEYS.items()
    ]
    sites = split_sections(deliveries, fmt).select(
        "station_id", *DELIVERY_ORDER, *coordinates
    )
    return prevent_filter_pushdown(sites, list(SITE_KEYS)).dropna()


def _parse_preamble_number(key: str, fmt: ExportFormat) -> Column:
    """Parse the number in the second cell of the first preamble line whose first cell is `key`."""
    lines = F.transform("preamble", lambda line: fmt.cells(line))
    matching_lines = F.filter(lines, lambda cells: cells[0] == key)
    return parse_decimal_comma(F.get(F.get(matching_lines, 0), 1))
