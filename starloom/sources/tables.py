"""Table definitions: schema, constraints and physical layout."""

from dataclasses import dataclass

# Sentinel for a column that defaults to the run timestamp.
RUN_TIMESTAMP_DEFAULT = "run clock"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``default`` is a SQL expression or :data:`RUN_TIMESTAMP_DEFAULT`. ``max_length`` is measured
    in code points.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and SQL types."""
    return tuple(Field(name, sql_type) for name, sql_type in column_types.items())


def text(name: str, max_length: int, required: bool = False) -> Field:
    """Build a string field with a maximum length."""
    return Field(name, "string", required, max_length)


@dataclass(frozen=True)
class Table:
    """A table's name, schema, keys and layout.

    ``key`` is the natural key, and ``subkey`` distinguishes rows that share it within a partition.
    ``surrogate`` is the surrogate key column, numbered from 1. ``partition`` is a non-null
    partition column, with one directory per value. Set ``gathered`` on tables with many
    partitions: rows are then shuffled by partition before a write, so that not every task writes
    a small file into every directory. Files are sorted by ``sort_by``.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    surrogate: str | None = None
    partition: str | None = None
    gathered: bool = False
    sort_by: tuple[str, ...] = ()
    subkey: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def fields_except(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name not in names)

    @property
    def partition_label(self) -> str:
        """SQL expression for a row's partition value as a string; '' if the table is unpartitioned."""
        return f"string({self.partition})" if self.partition else "''"
