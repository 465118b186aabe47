"""Queries that apply the nested-data operators to typed device reports rather than raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.operators import normalise
from rowmill.operators.branch import branch_explode
from rowmill.operators.rename import prefix_rename
from rowmill.sources.tables import read_table

PREFIXED_REPORTS_SQL = """
    SELECT
        report_id, user_id, reported_at,
        CASE WHEN device IS NOT NULL THEN {
            'device_model': device.model,
            'device_os': CASE WHEN device.os IS NOT NULL
                THEN {'os_name': device.os.name, 'os_version': device.os.version} END,
            'device_screen': CASE WHEN device.screen IS NOT NULL
                THEN {'screen_w': device.screen.w, 'screen_h': device.screen.h} END
        } END AS device,
        networks,
        [CASE WHEN app IS NOT NULL THEN {
            'apps_name': app.name,
            'apps_store': CASE WHEN app.store IS NOT NULL THEN {'store_mb': app.store.mb} END,
            'apps_runs': [CASE WHEN run IS NOT NULL THEN {'runs_secs': run.secs} END
                FOR run IN app.runs]
        } END FOR app IN apps] AS apps,
        [CASE WHEN crash IS NOT NULL
            THEN {'crashes_code': crash.code, 'crashes_fatal': crash.fatal} END
            FOR crash IN crashes] AS crashes,
        CASE WHEN radio IS NOT NULL THEN {
            'radio_bands': radio.bands,
            'radio_cells': [CASE WHEN c IS NOT NULL
                THEN {'cells_cell': c.cell, 'cells_dbm': c.dbm} END FOR c IN radio.cells]
        } END AS radio,
        pings
    FROM device_reports
"""

REPORT_BRANCHES_SQL = """
    WITH report_apps AS (
        SELECT report_id, user_id, app.name, app.runs,
            CASE WHEN app.store IS NOT NULL THEN {'store_mb': app.store.mb} END AS store
        FROM (SELECT report_id, user_id, unnest(apps) AS app FROM device_reports)
        WHERE app IS NOT NULL
    )
    SELECT report_id, user_id, name AS apps_name, store AS apps_store, run.secs AS runs_secs,
        NULL::VARCHAR AS crashes_code, NULL::BOOLEAN AS crashes_fatal
    FROM (SELECT *, unnest(runs) AS run FROM report_apps) WHERE run IS NOT NULL
    UNION ALL
    SELECT report_id, user_id, name, store, NULL, NULL, NULL FROM report_apps WHERE runs IS NULL
    UNION ALL
    SELECT report_id, user_id, NULL, NULL, NULL, crash.code, crash.fatal
    FROM (SELECT report_id, user_id, unnest(crashes) AS crash FROM device_reports)
    WHERE crash IS NOT NULL
    UNION ALL
    SELECT report_id, user_id, NULL, NULL, NULL, NULL, NULL
    FROM device_reports WHERE apps IS NULL AND crashes IS NULL
"""

STRUCT_LEAVES_SQL = """
    SELECT report_id, user_id, reported_at, device.model AS device_model,
        device.os.name AS device_os_name, device.os.version AS device_os_version,
        device.screen.w AS device_screen_w, device.screen.h AS device_screen_h,
        networks, apps, crashes, radio.bands AS radio_bands, radio.cells AS radio_cells, pings
    FROM device_reports
"""

ARRAY_COMBINATIONS_SQL = """
    WITH by_network AS (
        SELECT * REPLACE (unnest(if(len(networks) > 0, networks, [NULL])) AS networks)
        FROM device_reports
    ), by_app AS (
        SELECT * REPLACE (unnest(if(len(apps) > 0, apps, [NULL])) AS apps) FROM by_network
    ), by_crash AS (
        SELECT * REPLACE (unnest(if(len(crashes) > 0, crashes, [NULL])) AS crashes) FROM by_app
    )
    SELECT * REPLACE (unnest(if(len(pings) > 0, pings, [NULL])) AS pings) FROM by_crash
"""

FLAT_REPORTS_SQL = f"""
    WITH by_run AS (
        SELECT *, unnest(if(len(apps.runs) > 0, apps.runs, [NULL])) AS run
        FROM ({ARRAY_COMBINATIONS_SQL})
    ), by_band AS (
        SELECT *, unnest(if(len(radio.bands) > 0, radio.bands, [NULL])) AS band FROM by_run
    ), by_cell AS (
        SELECT *, unnest(if(len(radio.cells) > 0, radio.cells, [NULL])) AS cell FROM by_band
    )
    SELECT report_id, user_id, reported_at, device.model AS device_model,
        device.os.name AS device_os_name, device.os.version AS device_os_version,
        device.screen.w AS device_screen_w, device.screen.h AS device_screen_h, networks,
        apps.name AS apps_name, apps.store.mb AS apps_store_mb, run.secs AS apps_runs_secs,
        crashes.code AS crashes_code, crashes.fatal AS crashes_fatal, band AS radio_bands,
        cell.cell AS radio_cells_cell, cell.dbm AS radio_cells_dbm,
        unnest(if(len(pings) > 0, pings, [NULL])) AS pings
    FROM by_cell
"""


def prefix_rename_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prefix each nested field in the device reports with its parent's name."""
    return prefix_rename(read_table(spark, sf_dir, "device_reports"))


def branch_explode_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each report into one row per app run and per crash, without a Cartesian product."""
    reports_df = read_table(spark, sf_dir, "device_reports")
    renamed_df = prefix_rename(
        reports_df.select("report_id", "user_id", "apps", "crashes")
    )
    return branch_explode(renamed_df, on_bad_element="skip").select(
        "report_id",
        "user_id",
        "apps_name",
        "apps_store",
        "runs_secs",
        "crashes_code",
        "crashes_fatal",
    )


def flatten_structs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten device report structs into top-level columns, leaving arrays intact."""
    return normalise.flatten_structs(read_table(spark, sf_dir, "device_reports"))


def cross_explode_arrays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each report into the Cartesian product of its networks, apps, crashes and pings."""
    return normalise.cross_explode(read_table(spark, sf_dir, "device_reports"))


def normalise_until_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten device reports until no array or struct columns remain."""
    return normalise.normalise(read_table(spark, sf_dir, "device_reports"))
