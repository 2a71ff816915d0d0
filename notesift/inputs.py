"""Resolve the input tables and models used by jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from notesift.models.encoders import Encoder, WordVectorEncoder
from notesift.models.suite import TextModels
from notesift.operators.addresses import DOMAIN_ALIASES, StudentRegistry
from notesift.operators.feeds import Feeds
from notesift.rules.book import RuleBook
from notesift.schemas import INPUT_TABLES
from notesift.sources.readers import (
    conform_to_schema,
    is_path,
    scan_table,
    repartition_single_file,
)


class InputTables:
    """The input tables `<folder>/<name>.parquet`, each read with its declared schema.

    `locations` overrides individual tables with a path, a catalog table or a DataFrame. `columns`
    maps standard column names to source column names, as in `{"emails": {"html": "BODY"}}`.
    `encoder` and `models` override the built-in defaults. Tables are read lazily.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str | DataFrame] | None = None,
        aliases: Mapping[str, str] = DOMAIN_ALIASES,
        encoder: Encoder | None = None,
        models: TextModels | None = None,
        columns: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self.models = models or TextModels()
        self.folder = folder.rstrip("/")
        self._locations = dict(locations or {})
        self._aliases = aliases
        self._encoder = encoder
        self._columns = dict(columns or {})
        if (
            unknown := (self._locations.keys() | self._columns.keys())
            - INPUT_TABLES.keys()
        ):
            raise ValueError(f"unknown input tables: {', '.join(sorted(unknown))}")
        for name, column_mapping in self._columns.items():
            if unknown := column_mapping.keys() - INPUT_TABLES[name].names:
                raise ValueError(
                    f"unknown columns of {name}: {', '.join(sorted(unknown))}"
                )

    def location(self, name: str) -> str | DataFrame:
        return self._locations.get(name, f"{self.folder}/{name}.parquet")

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read one input table. CPU-heavy jobs set `spread` to repartition it across the cores."""
        location = self.location(name)
        schema = INPUT_TABLES[name]
        if isinstance(location, DataFrame):
            return conform_to_schema(location, schema, self._columns.get(name, {}))
        if name in self._columns:
            df = conform_to_schema(
                scan_table(self.spark, location), schema, self._columns[name]
            )
        else:
            df = scan_table(self.spark, location, schema)
        return repartition_single_file(df, location) if spread else df

    def is_plain_parquet(self, name: str) -> bool:
        """Check whether an input is a path with no column mapping, so a table can reuse its files."""
        location = self.location(name)
        return (
            isinstance(location, str)
            and is_path(location)
            and name not in self._columns
        )

    def register(self) -> StudentRegistry:
        return StudentRegistry(self.table("people"), aliases=self._aliases)

    def feeds(self, spread: bool = False) -> Feeds:
        return Feeds(
            self.register(),
            self.table("emails", spread),
            self.table("mentor_notes", spread),
            self.table("enrollment_notes", spread),
        )

    def history(self, spread: bool = False) -> DataFrame:
        return self.table("sentence_history", spread)

    @property
    def encoder(self) -> Encoder:
        if self._encoder is None:
            self._encoder = WordVectorEncoder(self.table("word_vectors"))
        return self._encoder

    def active_topics(self) -> RuleBook:
        """Load the currently active topics. Raises InvalidRule if any rule is invalid."""
        return RuleBook.active(self.table("rulesets"), self.encoder)
