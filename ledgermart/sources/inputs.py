"""Loading and schema validation of a run's input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.parallel import run_in_parallel
from ledgermart.rules import Rules
from ledgermart.sinks.files import Location
from ledgermart.sources.schemas import (
    INPUT_SCHEMAS,
    SchemaMismatchError,
    find_schema_errors,
)

# Supported file formats and their reader options, in order of preference.
FORMATS = {"parquet": {}, "orc": {}, "json": {"mode": "FAILFAST"}}


@dataclass(frozen=True)
class Inputs:
    """Input tables by name, read from `<folder>/<name>.<format>` (a file or a folder of files).

    A DataFrame in `supplied` overrides the table of that name, so a table can come from any Spark
    data source. A prebuilt mart can be supplied in the same way. `rules` apply to all marts built
    from these inputs. A stored table's schema is validated on first use.
    """

    spark: SparkSession
    folder: str | None = None
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    rules: Rules = field(default_factory=Rules)
    _sound_paths: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        """Create inputs from a folder path, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, str(source))

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.supplied:
            return self.supplied[name]
        self._require_sound(self._problems(name))
        file_format = self._format(name)
        path = f"{self.folder}/{name}.{file_format}"
        return self.spark.read.load(
            path, file_format, INPUT_SCHEMAS[name], **FORMATS[file_format]
        )

    def supplying(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables added or overridden."""
        return replace(self, supplied={**self.supplied, **tables})

    def without(self, name: str) -> "Inputs":
        """Return a copy with the override for `name` removed."""
        return replace(
            self, supplied={n: df for n, df in self.supplied.items() if n != name}
        )

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Return a table's supplied streaming DataFrame, or else a file stream over its path."""
        self._require_sound(self._problems(name))
        if name in self.supplied:
            if not self.supplied[name].isStreaming:
                raise ValueError(
                    f"a stream cannot follow {name}: it is supplied as a fixed table"
                )
            return self.supplied[name]
        file_format = self._format(name)
        # The file source rejects a plain path to a single file, but accepts a glob that matches it.
        glob = f"{self.folder}/{{{name}.{file_format}}}"
        reader = self.spark.readStream.options(**FORMATS[file_format], **options)
        return reader.load(glob, file_format, INPUT_SCHEMAS[name])

    def check(self, *names: str) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has an incompatible type.

        Reading with a declared schema turns a missing column into nulls, so jobs call this before
        they write anything. JSON has no schema to validate; malformed records fail at read time.
        """
        checks = (partial(self._problems, name) for name in sorted(set(names)))
        errors_by_table = run_in_parallel(self.spark, checks)
        self._require_sound([error for errors in errors_by_table for error in errors])

    def check_files(self, name: str, paths: Iterable[str]) -> None:
        """Like `check`, but validate a table's files individually, as each has its own schema."""
        file_format = self._format(name)

        def find_file_errors(path: str) -> list[str]:
            errors = _find_table_schema_errors(
                name, self.spark.read.load(path, file_format)
            )
            return [f"{error} in {path}" for error in errors]

        if file_format != "json":
            results = run_in_parallel(
                self.spark, (partial(find_file_errors, p) for p in paths)
            )
            self._require_sound(
                [error for file_errors in results for error in file_errors]
            )

    @staticmethod
    def _require_sound(errors: list[str]) -> None:
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if name in self.supplied:
            return _find_table_schema_errors(name, self.supplied[name])
        file_format = self._format(name)
        path = f"{self.folder}/{name}.{file_format}"
        if file_format == "json" or path in self._sound_paths:
            return []
        try:
            errors = _find_table_schema_errors(
                name, self.spark.read.load(path, file_format)
            )
        except AnalysisException as exc:
            # No schema can be inferred from a folder that has no files yet.
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []
        if not errors:
            self._sound_paths.add(path)
        return errors

    def _format(self, name: str) -> str:
        if self.folder is not None:
            for file_format in FORMATS:
                if Location(self.spark, f"{self.folder}/{name}.{file_format}").exists():
                    return file_format
        raise FileNotFoundError(
            f"the table {name} is neither supplied nor in {self.folder}"
        )


Source = str | Inputs


def _find_table_schema_errors(name: str, df: DataFrame) -> list[str]:
    expected_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return [
        f"{name}.{error}" for error in find_schema_errors(expected_schema, df.schema)
    ]
