"""Raw input for a load: three lookup tables, flight records and case records, all as strings."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.operators.stacking import union_all
from flightcase.schemas import CODE_LISTS, INPUT_FIELDS, STAGED_TABLES, CodeList, ddl
from flightcase.session import map_concurrently
from flightcase.sources import files
from flightcase.sources.csv_reader import CsvFiles, Paths
from flightcase.sources.csv_writer import write_field_files
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.views import temporary_views

# A root folder (see ``discover_input_paths``), or the files for each input in ``INPUT_FIELDS``.
Inputs = str | Mapping[str, Paths | CsvFiles]

_LOOKUP_FILE_PATTERN = re.compile(
    r"(airline|airport|state)s?([-_][a-z]?[0-9]+)*(\.\w+)*", re.IGNORECASE
)


class AmbiguousInputError(ValueError):
    """Raised when a file cannot be mapped to exactly one input."""


@dataclass(frozen=True)
class Delivery:
    """The input data for one load.

    Attributes:
        tables: The five raw tables, keyed by their names in ``STAGED_TABLES``.
        rejected_codes: Lookup records excluded from ``tables`` for not having exactly two fields.
    """

    tables: dict[str, DataFrame]
    rejected_codes: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, source: TableSource) -> "Delivery":
        """Read a delivery from existing ``raw_*`` staging tables."""
        tables = {name: read_table(spark, source, name) for name in STAGED_TABLES}
        return cls(
            tables, rejected_codes=spark.read.schema(ddl("rejected_codes")).parquet()
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, inputs: Inputs, partial: bool = False
    ) -> "Delivery":
        """Read a delivery from CSV files; see ``find_inputs``."""
        sources = find_inputs(spark, inputs, partial)
        dfs = map_concurrently(
            spark, lambda name: sources[name].read(INPUT_FIELDS[name]), sources
        )
        tables = {f"raw_{name}": df for name, df in dfs.items()}
        malformed_dfs = []
        for code_list in CODE_LISTS:
            lookup_df = tables[code_list.staged_table]
            malformed_dfs.append(
                lookup_df.select("line_id", "file_name", "ragged_line").dropna()
            )
            valid_df = lookup_df.where(F.isnull("ragged_line")).drop("ragged_line")
            tables[code_list.staged_table] = valid_df.withColumnRenamed(
                "line_id", "line_no"
            )
        return cls(tables, union_all(malformed_dfs))

    @property
    def flights(self) -> DataFrame:
        return self.tables["raw_flights"]

    @property
    def cases(self) -> DataFrame:
        return self.tables["raw_cases"]

    def lookup(self, code_list: CodeList) -> DataFrame:
        """Return the raw lookup table for a code list."""
        return self.tables[code_list.staged_table]

    def write_csv(self, output_dir: str) -> dict[str, CsvFiles]:
        """Write the delivery as CSV to an empty folder and return the files for each input."""

        def write_input(name: str) -> CsvFiles:
            df = self.tables[f"raw_{name}"]
            if "line_no" in df.columns:
                df = df.withColumn("file_name", F.lit(f"{name}.csv"))
                return write_field_files(
                    df, INPUT_FIELDS[name], f"{output_dir}/{name}", "line_no"
                )
            return write_field_files(df, INPUT_FIELDS[name], f"{output_dir}/{name}")

        return map_concurrently(self.flights.sparkSession, write_input, INPUT_FIELDS)

    @contextmanager
    def staged(self, prefix: str | None = None) -> Iterator["Delivery"]:
        """Register the tables as temp views (``<prefix>raw_flights`` etc.), dropped on exit."""
        with temporary_views(
            self.flights.sparkSession, self.tables, prefix
        ) as read_view:
            yield replace(self, tables={name: read_view(name) for name in self.tables})


def find_inputs(
    spark: SparkSession, inputs: Inputs, partial: bool = False
) -> dict[str, CsvFiles]:
    """Resolve the files for ``airlines``, ``airports``, ``states``, ``flights`` and ``cases``.

    Each input is a file, a folder or a list of either, with any name or location. Path order
    determines arrival order. All inputs are required unless ``partial`` is set.
    """
    provided = (
        discover_input_paths(spark, inputs) if isinstance(inputs, str) else inputs
    )
    if unknown := sorted(provided.keys() - INPUT_FIELDS.keys()):
        raise AmbiguousInputError(
            f"{unknown[0]} is none of the inputs {', '.join(INPUT_FIELDS)}."
        )
    if (
        missing := [name for name in INPUT_FIELDS if not provided.get(name)]
    ) and not partial:
        raise FileNotFoundError(f"The delivery has no {' and no '.join(missing)}.")
    input_paths = {name: provided.get(name, ()) for name in INPUT_FIELDS}
    sources = {
        name: paths if isinstance(paths, CsvFiles) else CsvFiles.at(spark, paths)
        for name, paths in input_paths.items()
    }
    path_counts = Counter(
        file.path for source in sources.values() for file in source.members
    )
    if duplicate_paths := [path for path, count in path_counts.items() if count > 1]:
        raise AmbiguousInputError(
            f"{duplicate_paths[0]} is named for more than one input."
        )
    return sources


def discover_input_paths(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Discover the input paths in a folder containing ``flights/``, ``cases/`` and ``lookups/``.

    ``lookups/`` holds at most one file per code list, named like ``AIRLINE.txt``,
    ``airports_v2.csv`` or ``states_2022-01.csv.gz``. Any other file there raises an error, so that
    no file is misclassified or silently ignored.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"There is no file or folder at {input_dir}.")
    entries = files.list_names(spark, input_dir)
    paths = {
        name: f"{input_dir}/{name}" for name in ("flights", "cases") if name in entries
    }
    for file in (
        files.list_files(spark, f"{input_dir}/lookups") if "lookups" in entries else ()
    ):
        match = _LOOKUP_FILE_PATTERN.fullmatch(file.name)
        if not match:
            raise AmbiguousInputError(
                f"{file.path} is no known code list; name a path per input."
            )
        name = f"{match[1].lower()}s"
        if paths.setdefault(name, file.path) != file.path:
            raise AmbiguousInputError(
                f"Both {paths[name]} and {file.path} could list the {name}."
            )
    return paths
