"""The persisted warehouse and the control table that tracks each loader's watermark."""

import json
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, inline, lit

from starloom.operators.joins import union_all
from starloom.session import run_concurrently
from starloom.sources.order_system import INITIAL_WATERMARK
from starloom.sources.store import Draft, TableStore
from starloom.sources.tables import Table
from starloom.warehouse.schema import (
    CONTROL,
    LOADED_TABLES,
    DIMENSION_SOURCE_TABLES,
    QUARANTINE,
    WAREHOUSE_TABLES,
)

OK = "OK"
STATUS_FAILED = "ERRO"


@dataclass(frozen=True)
class ControlRow:
    """One loader's row in the control table; ``ultimo_registro`` is its watermark."""

    id: int
    nome_processo: str
    ultima_execucao: datetime | None = INITIAL_WATERMARK
    ultimo_registro: datetime | None = INITIAL_WATERMARK
    registros_inseridos: int = 0
    registros_atualizados: int = 0
    status: str = OK
    mensagem: str | None = None


_INITIAL_CONTROL_ROWS = {
    table.name: ControlRow(n, table.name)
    for n, table in enumerate(LOADED_TABLES, start=1)
}


@dataclass(frozen=True)
class LoadResult:
    """A load's new watermark, inserted and updated row counts, and optional message."""

    mark: datetime
    inserted: int
    updated: int
    message: str | None = None


@dataclass(frozen=True)
class ControlUpdate:
    """A loader's updated control row, staged but not yet published."""

    row: ControlRow
    draft: Draft


class Warehouse(TableStore):
    """The six dimensions, the sales fact table and the control table under one location.

    ``control`` holds the control table's rows, one for each of seven loaders, keyed by table name.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        rows = self.read(CONTROL).collect() if self.exists(CONTROL) else []
        self.control = {row.nome_processo: ControlRow(**row.asDict()) for row in rows}

    def create(self) -> None:
        """Create any missing tables, seeding the control table if it is new."""
        missing_drafts = [
            self.emptied(table) for table in LOADED_TABLES if not self.exists(table)
        ]
        if not self.exists(CONTROL):
            self.save_control(_INITIAL_CONTROL_ROWS, *missing_drafts)
        elif missing_drafts:
            self.publish(*missing_drafts)

    def reset(self) -> None:
        """Drop and recreate the eight tables. Other tables at the location are unaffected."""
        self.save_control(
            _INITIAL_CONTROL_ROWS, *(self.emptied(table) for table in LOADED_TABLES)
        )

    def mark(self, table: Table) -> datetime:
        """Return the table's watermark. A missing watermark means nothing has been loaded."""
        return self._control_row(table).ultimo_registro or INITIAL_WATERMARK

    def source_marks(self) -> dict[Table, datetime]:
        """Return each loader's watermark, keyed by its source table."""
        return {
            source_table: self.mark(table)
            for table, source_table in DIMENSION_SOURCE_TABLES.items()
        }

    def tidy(self) -> list[str]:
        """Compact every table and return the folders that are no longer referenced."""
        tables = (*WAREHOUSE_TABLES, QUARANTINE)
        run_concurrently(self.spark, (partial(self.compact, table) for table in tables))
        return [folder for table in tables for folder in self.obsolete_folders(table)]

    def last_run(self, table: Table) -> datetime:
        """Return the run timestamp of the table's last load attempt."""
        return self._control_row(table).ultima_execucao or INITIAL_WATERMARK

    def forget_mark(self, table: Table) -> None:
        """Clear the watermark so the next load does a full extract, including late-arriving rows."""
        self.publish_control(self._write_row(table, ultimo_registro=None))

    def write_progress(
        self, table: Table, run_time: datetime, result: LoadResult
    ) -> ControlUpdate:
        """Stage a control row with the new watermark and counters incremented by this load."""
        previous_row = self._control_row(table)
        return self._write_row(
            table,
            ultima_execucao=run_time,
            ultimo_registro=result.mark,
            registros_inseridos=previous_row.registros_inseridos + result.inserted,
            registros_atualizados=previous_row.registros_atualizados + result.updated,
            status=OK,
            mensagem=result.message,
        )

    def record_failure(self, table: Table, run_time: datetime, message: str) -> None:
        """Record why a loader failed, leaving its watermark and counters unchanged."""
        update = self._write_row(
            table, ultima_execucao=run_time, status=STATUS_FAILED, mensagem=message
        )
        self.publish_control(update)

    def publish_control(self, update: ControlUpdate, *drafts: Draft) -> None:
        """Publish a control row and its associated ``drafts`` in a single commit."""
        self.publish(*drafts, update.draft)
        self.control[update.row.nome_processo] = update.row

    def save_control(self, control: dict[str, ControlRow], *drafts: Draft) -> None:
        """Overwrite the control table and publish any ``drafts`` in the same commit."""
        self.publish(*drafts, self.rewrite(CONTROL, self._as_table(*control.values())))
        self.control = dict(control)

    def table_sizes(self) -> DataFrame:
        """Return each table's ``table_rows`` and largest surrogate key, ``max_key`` (0 if empty)."""
        keys_df = union_all(
            self.read(table).selectExpr(
                f"'{table.name}' AS table_name", f"{table.surrogate} AS sk"
            )
            for table in WAREHOUSE_TABLES
        )
        sizes_df = keys_df.groupBy("table_name").agg(
            expr("count(*) AS table_rows"), expr("max(sk) AS max_key")
        )
        table_names = explode(lit([table.name for table in WAREHOUSE_TABLES]))
        tables_df = self.spark.range(1, numPartitions=1).select(
            table_names.alias("table_name")
        )
        return tables_df.join(sizes_df, "table_name", "left").fillna(0)

    def status(self) -> DataFrame:
        """Return the control table joined with each table's row count."""
        sizes_df = self.table_sizes().selectExpr(
            "table_name AS nome_processo", "table_rows"
        )
        return self.read(CONTROL).join(sizes_df, "nome_processo")

    def _control_row(self, table: Table) -> ControlRow:
        return self.control.get(table.name, _INITIAL_CONTROL_ROWS[table.name])

    def _write_row(self, table: Table, **changes: object) -> ControlUpdate:
        row = replace(self._control_row(table), **changes)
        return ControlUpdate(
            row, self.write(CONTROL, self._as_table(row), replaces=[table.name])
        )

    def _as_table(self, *rows: ControlRow) -> DataFrame:
        """Build a DataFrame from a literal, which unlike ``createDataFrame`` needs no Python worker."""
        rows_json = json.dumps(
            [asdict(row) for row in rows], default=datetime.isoformat
        )
        parsed = from_json(lit(rows_json), f"array<struct<{CONTROL.ddl}>>")
        return self.spark.range(1, numPartitions=1).select(inline(parsed))
