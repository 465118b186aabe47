"""Ingest each log file exactly once, however late it arrives."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rowmill.functions.dates import DATE_FORMAT
from rowmill.operators.flatten import TOLERANT, FlattenOptions, flatten_framed
from rowmill.operators.framing import framed_lines
from rowmill.operators.projection import FieldList
from rowmill.plans.inference import profile_payloads
from rowmill.plans.reuse import create_report_df
from rowmill.session import run_concurrently
from rowmill.sources.dated_table import DatedTable, count_orc_rows, write_orc
from rowmill.sources.files import FileEntry, HadoopFileSystem
from rowmill.sources.logs import daily_file_glob, list_input_dates, read_logs

HISTORY_COLUMNS = (
    "dt string, run_date string, write_mode string, file_count bigint, records bigint, "
    "row_count bigint"
)


@dataclass(frozen=True)
class IncrementalFileLoader:
    """Incrementally load the files in ``input_dir`` that have not been ingested yet.

    The first run to ingest files for a date overwrites that partition; later runs append. Each
    writes a manifest to ``<table>/_taken/<date>``. An append is staged, recorded in a manifest and
    only then moved into the partition, and the next run completes any interrupted move. A failure
    at any point therefore neither loses nor duplicates a file.

    Each run writes its own inferred types. Set hints in ``options`` if a small file may lack a
    requested column.
    """

    input_dir: str
    table: DatedTable
    fields: FieldList
    options: FlattenOptions = TOLERANT

    def run(self, now: datetime) -> None:
        """Ingest new files for dates before ``now`` that were last modified before ``now``."""
        self.catch_up([now])

    def catch_up(self, run_times: Sequence[datetime]) -> None:
        """Backfill several runs, chronologically within each date and concurrently across dates."""
        spark = self.table.spark
        dates = list_input_dates(spark, self.input_dir)
        run_concurrently(
            spark, lambda date: self._follow(date, sorted(run_times)), dates
        )

    def history(self) -> DataFrame:
        """Return one row for each date and run that ingested files."""
        dates = [
            folder.name for folder in self.table.files.glob(self._receipt_folder("*"))
        ]
        runs = [
            (
                date,
                m["run_date"],
                m["write_mode"],
                len(m["files"]),
                m["records"],
                m["row_count"],
            )
            for date in dates
            for m in self._receipts(date)
        ]
        return create_report_df(self.table.spark, runs, HISTORY_COLUMNS)

    def _follow(self, date: str, run_times: Sequence[datetime]) -> None:
        manifests = self._receipts(date)
        if manifests:
            self._publish(date, manifests[-1])
        pattern = daily_file_glob(self.input_dir, date, self.table.name)
        input_files = list(
            HadoopFileSystem(self.table.spark, self.input_dir).glob(pattern)
        )
        for run_time in run_times:
            ingested_names = {
                name for manifest in manifests for name in manifest["files"]
            }
            available_files = (
                file
                for file in input_files
                if file.modified < run_time.timestamp() * 1000
            )
            new_files = [
                file for file in available_files if file.name not in ingested_names
            ]
            run_date = run_time.strftime(DATE_FORMAT)
            if new_files and date < run_date:
                manifest = {
                    "run_date": run_date,
                    **self._write(date, new_files, first=not manifests),
                }
                self.table.files.write_json(
                    self._receipt_path(date, len(manifests)), manifest
                )
                self._publish(date, manifest)
                manifests.append(manifest)

    def _write(self, date: str, files: list[FileEntry], first: bool) -> dict:
        lines = read_logs(self.table.spark, [file.path for file in files])
        framed_df = framed_lines(lines, self.options.line_format)
        profile = profile_payloads(framed_df, self.options.is_strict)
        flattened_df = flatten_framed(
            framed_df, self.fields, self.options, table=self.table.name, census=profile
        )
        if first:
            output_dir = self.table.folder(date)
            self.table.replace(date, flattened_df)
        else:
            output_dir = f"{self.table.path}/_incoming/{uuid.uuid4().hex}"
            write_orc(self.table.appendable(flattened_df), output_dir)
        return {
            "write_mode": "overwrite" if first else "append",
            "files": [file.name for file in files],
            "records": profile.records,
            "row_count": count_orc_rows(self.table.spark, output_dir),
            "folder": output_dir.removeprefix(self.table.path),
        }

    def _publish(self, date: str, manifest: dict) -> None:
        if manifest["write_mode"] == "append":
            for file in self.table.files.data_files(
                self.table.path + manifest["folder"]
            ):
                self.table.files.move(
                    file.path, f"{self.table.folder(date)}/{file.name}"
                )

    def _receipt_folder(self, date: str) -> str:
        return f"{self.table.path}/_taken/{date}"

    def _receipt_path(self, date: str, index: int) -> str:
        return f"{self._receipt_folder(date)}/{index}"

    def _receipts(self, date: str) -> list[dict]:
        manifests: list[dict] = []
        while manifest := self.table.files.read_json(
            self._receipt_path(date, len(manifests))
        ):
            manifests.append(manifest)
        return manifests
