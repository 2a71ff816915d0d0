"""Run notesift jobs. Inputs are read-only; all results are written to tables under the store."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import product
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from notesift.functions.dates import parse_day
from notesift.functions.segments import NAMED_BOUNDARIES
from notesift.inputs import InputTables
from notesift.models.classifier import ModelStore
from notesift.models.hashing import HashingEncoder
from notesift.models.prototypes import (
    SENTIMENT_DESCRIPTIONS,
    fit_from_label_descriptions,
)
from notesift.models.suite import TextModels
from notesift.models.term_pipeline import GridPoint
from notesift.operators.addresses import DOMAIN_ALIASES
from notesift.operators.documents import PREVIEW_SIZE
from notesift.operators.feeds import Feeds
from notesift.operators.merge import REPLACEMENT_KEYS
from notesift.operators.sampling import is_sampled_document
from notesift.operators.topic_catalog import TopicCatalog
from notesift.plans import training
from notesift.plans.backfill import Backfill
from notesift.plans.enrich import run_enrich
from notesift.plans.history import (
    import_history,
    run_reembed,
    run_refresh,
    run_retag,
    run_tag,
    run_tag_catalog,
)
from notesift.plans.ingest import run_ingest
from notesift.plans.nightly import NightlyTables, run_nightly
from notesift.plans.repair import run_repair
from notesift.plans.search import preview_stored, write_partitioned_by_cell
from notesift.plans.serving import export_serving
from notesift.plans.tuning import run_tuning
from notesift.queries.catalog import discover_queries
from notesift.schemas import INPUT_TABLES, INTENTS, SENTIMENTS
from notesift.session import build_session
from notesift.sources.readers import read_parquet_stream
from notesift.sources.tables import Table
from notesift.streaming import feeds, topics
from notesift.streaming.schedule import StreamConfig

# Maximum number of files per micro-batch when a stream processes a backlog.
_MAX_DELIVERY_FILES = 1_000


class Commands:
    """CLI subcommands. Each public method is a command, and its parameters are the arguments."""

    def __init__(self, inputs: InputTables, store: str):
        self._inputs = inputs
        self._spark = inputs.spark
        self._store = store
        self._tables = NightlyTables.under(self._spark, store)

    def import_history(self, name, buckets):
        """Initialize the history table from the sentence_history input, partitioned by month."""
        if name:
            self._tables.history.publish(name)
        import_history(self._inputs, self._tables.history, buckets=buckets)

    def ingest(self, start, end, run_date, backfill, bounds):
        """Ingest the feeds for a date range, by default yesterday, into the sentence table."""
        run_ingest(
            self._inputs, self._tables.sentences, start, end, backfill, run_date, bounds
        )

    def enrich(self):
        """Build the enriched table from the sentence table."""
        run_enrich(self._inputs, self._tables.sentences.read(), self._tables.enriched)

    def refresh(self, batch, replace):
        """Merge a batch into the history and recompute all tags."""
        active_topics = self._inputs.active_topics()
        run_refresh(
            self._tables.history, self._table(batch).read(), active_topics, replace
        )

    def nightly(self, run_date, bounds, replace):
        """Run ingest, enrich and refresh in sequence."""
        run_nightly(self._inputs, self._tables, run_date, bounds, replace)

    def backfill(self, first_day, last_day, chunks, bounds, from_scratch):
        """Ingest and enrich a long date range in chunks, resuming any incomplete run."""
        job = Backfill(
            self._inputs, self._table("backfill"), first_day, last_day, chunks, bounds
        )
        job.run(resume=not from_scratch)
        job.report().orderBy("chunk").show(chunks)

    def repair(self, bounds):
        """Reconcile the history with the feeds by upserting missing and changed documents."""
        run_repair(self._inputs, self._tables.history, bounds)

    def tag_catalog(self):
        """Retag the full history; intended for thousands of active topics."""
        active_rules = self._inputs.table("rulesets").filter("is_active")
        run_tag_catalog(
            self._tables.history, TopicCatalog.of(active_rules, self._inputs.encoder)
        )

    def tag(self):
        """Retag the full history with the active topics."""
        run_tag(self._tables.history, self._inputs.active_topics())

    def reembed(self):
        """Re-embed the full history with the current encoder and retag it."""
        run_reembed(
            self._tables.history, self._inputs.table("rulesets"), self._inputs.encoder
        )

    def retag(self, topic, rule_file):
        """Apply one edited rule to the history, leaving other tags unchanged."""
        run_retag(
            self._tables.history,
            topic,
            rule_file.read_text("utf-8"),
            self._inputs.encoder,
        )

    def load_serving(self, fraction):
        """Load the serving table with a sample of the history's documents."""
        sample_df = self._tables.history.read().filter(is_sampled_document(fraction))
        target = self._table("serving")
        rejects = self._table("serving_rejects")
        export_serving(sample_df, target, rejects, unique_keys=True)

    def load_cells(self):
        """Copy the history into the cells table, where similarity filters can prune partitions."""
        history_df = self._tables.history.read()
        phrases = self._inputs.active_topics().phrases
        write_partitioned_by_cell(
            history_df, self._table("cells"), self._inputs.encoder, phrases
        )

    def preview(self, rule_file, limit, sentences):
        """Print the oldest documents that match a rule."""
        table = self._table(sentences)
        rule = rule_file.read_text("utf-8")
        for hit in preview_stored(
            table, rule, self._inputs.encoder, limit
        ).toLocalIterator():
            print(
                f"{hit.createdatetime} {hit.source} {hit.source_id}: {hit.highlighted}"
            )

    def prepare_training(self):
        """Write balanced training and validation tables of labelled intents."""
        raw_df = self._inputs.table("raw_intents")
        training.run_prepare(raw_df, self._table("train"), self._table("validation"))

    def train_intent(self, model, epochs):
        """Train, evaluate and publish an intent model."""
        splits = training.build_training_splits(self._inputs.table("raw_intents"))
        training.run_intent_training(
            splits, _model_store(self._spark, self._store), model, epochs
        )

    def tune_intent(self, model, max_ngrams, penalties):
        """Grid-search the intent model's hyperparameters and publish the best model."""
        splits = training.build_training_splits(self._inputs.table("raw_intents"))
        grid = [GridPoint(*params) for params in product(max_ngrams, penalties)]
        run_tuning(splits, _model_store(self._spark, self._store), model, grid)

    def describe_labels(self, model, label):
        """Fit and publish a zero-shot model from label descriptions, by default the sentiments."""
        history_df = self._tables.history.read()
        vectors_df = self._inputs.table("word_vectors")
        fitted = fit_from_label_descriptions(
            history_df, dict(label) or SENTIMENT_DESCRIPTIONS, vectors_df
        )
        _model_store(self._spark, self._store).save(model, fitted)

    def train_sentiment(self, model, epochs):
        """Train a sentiment model on the history's labels and publish it."""
        fitted = training.fit_sentiment_model(self._tables.history.read(), epochs)
        _model_store(self._spark, self._store).save(model, fitted)

    def stream_ingest(self, landing, interval):
        """Parse incoming notes and e-mails into sentences."""
        streams = [
            self._watch(landing, f)
            for f in ("emails", "mentor_notes", "enrollment_notes")
        ]
        all_feeds = Feeds(self._inputs.register(), *streams)
        feeds.start_ingest(
            all_feeds, *self._live("sentences", interval)
        ).awaitTermination()

    def stream_edits(self, landing, interval):
        """Upsert the sentences of each enrollment note's latest version."""
        notes_df = self._watch(landing, "enrollment_notes")
        feeds.start_note_upserts(
            notes_df, *self._live("notes", interval)
        ).awaitTermination()

    def stream_enrich(self, landing, interval):
        """Enrich and tag incoming parsed sentences."""
        stream_df = self._watch(landing, "parsed_sentences")
        rule_book = self._inputs.active_topics()
        encoder = self._inputs.encoder
        sink = self._live("tagged", interval)
        topics.start_enrich_and_tag(
            stream_df, rule_book, encoder, *sink
        ).awaitTermination()

    def stream_refresh(self, landing, interval):
        """Merge incoming enriched sentences into a live copy of the history."""
        stream_df = self._watch(landing, "sentence_batch")
        rule_book = self._inputs.active_topics()
        sink = self._live("history", interval)
        topics.start_refresh(
            stream_df, self._tables.history.read(), rule_book, *sink
        ).awaitTermination()

    def stream_counts(self, landing, interval):
        """Maintain daily counts per topic over incoming enriched sentences."""
        stream_df = self._watch(landing, "sentence_batch")
        rule_book = self._inputs.active_topics()
        topics.start_daily_counts(
            stream_df, rule_book, *self._live("counts", interval)
        ).awaitTermination()

    def publish(self, stored_table, catalog_name):
        """Register a stored table in the catalog and keep it in sync with every write."""
        self._table(stored_table).publish(catalog_name)

    def query(self, query, output):
        """Run a predefined query over the inputs, and show the first rows or write the result."""
        result_df = discover_queries()[query](self._spark, self._inputs.folder)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=60)

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._store}/{name}")

    def _watch(self, landing: str, name: str) -> DataFrame:
        return read_parquet_stream(
            self._spark, f"{landing}/{name}", INPUT_TABLES[name], _MAX_DELIVERY_FILES
        )

    def _live(self, name: str, interval: str | None) -> tuple[Table, StreamConfig]:
        return self._table(f"live_{name}"), StreamConfig(
            f"{self._store}/progress/{name}", interval
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("notesift").setLevel(logging.INFO)
    spark = build_session()
    try:
        aliases = dict(args.alias) or DOMAIN_ALIASES
        models = _models(spark, args)
        locations = dict(args.table)
        columns = _columns_by_table(args.column)
        encoder = HashingEncoder(spark) if args.encoder == "hashing" else None
        inputs = InputTables(
            spark, args.inputs, locations, aliases, encoder, models, columns
        )
        command_args = [getattr(args, name) for name in _parameter_names(args.command)]
        args.command(Commands(inputs, args.store), *command_args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"notesift: {error}\n")


def _columns_by_table(pairs: Sequence[tuple[str, str]]) -> dict[str, dict[str, str]]:
    columns = {}
    for qualified_name, source_name in pairs:
        table, _, name = qualified_name.partition(".")
        columns.setdefault(table, {})[name] = source_name
    return columns


def _model_store(spark: SparkSession, store: str) -> ModelStore:
    return ModelStore(spark, f"{store}/models")


def _models(spark: SparkSession, args: argparse.Namespace) -> TextModels:
    model_store = _model_store(spark, args.store)
    overrides = {}
    if args.intent_model and model_store.is_pipeline(args.intent_model):
        overrides["intent"] = model_store.load_pipeline(args.intent_model, INTENTS)
    elif args.intent_model:
        overrides["intent"] = model_store.load(args.intent_model, INTENTS).logits
    if args.sentiment_model:
        overrides["sentiment"] = model_store.load(
            args.sentiment_model, SENTIMENTS
        ).scores
    return TextModels(**overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="notesift", description=__doc__)
    key_value_spec = {"type": _parse_key_value, "action": "append", "default": []}
    parser.add_argument(
        "--inputs", required=True, help="folder with the tables <name>.parquet"
    )
    parser.add_argument(
        "--store", required=True, help="folder for result tables and models"
    )
    parser.add_argument(
        "--table",
        **key_value_spec,
        metavar="NAME=WHERE",
        help="an input that is elsewhere",
    )
    parser.add_argument(
        "--column",
        **key_value_spec,
        metavar="TABLE.NAME=OWN",
        help="a column's own name",
    )
    parser.add_argument(
        "--alias", **key_value_spec, metavar="@ALIAS=@MAIN", help="equal mail domains"
    )
    parser.add_argument(
        "--encoder", choices=["word-vectors", "hashing"], default="word-vectors"
    )
    parser.add_argument("--intent-model", help="a published model to enrich with")
    parser.add_argument("--sentiment-model", help="a published model to enrich with")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    specs_by_param = {
        flag.lstrip("-").replace("-", "_"): (flag, spec)
        for flag, spec in _argument_specs()
    }
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(command=method)
            for flag, spec in map(specs_by_param.get, _parameter_names(method)):
                subparser.add_argument(flag, **spec)
    return parser


def _argument_specs() -> list[tuple[str, dict]]:
    date_spec = {"type": parse_day, "help": "YYYY-MM-DD"}
    return [
        ("first_day", date_spec),
        ("last_day", date_spec),
        ("--start", date_spec),
        ("--end", date_spec),
        (
            "--run-date",
            date_spec
            | {"help": "the day after the one to ingest; today in UTC by default"},
        ),
        (
            "--backfill",
            {"action": "store_true", "help": "take enrollment notes by creation time"},
        ),
        (
            "--bounds",
            {
                "choices": NAMED_BOUNDARIES,
                "default": "terminal",
                "help": "where text is cut",
            },
        ),
        ("--batch", {"choices": ["enriched", "backfill"], "default": "enriched"}),
        ("--replace", {"choices": REPLACEMENT_KEYS, "default": "sentence"}),
        ("--chunks", {"type": int, "default": 6}),
        (
            "--from-scratch",
            {"action": "store_true", "help": "discard earlier progress"},
        ),
        ("topic", {"help": "the topic's name"}),
        ("rule_file", {"type": Path, "help": "a file with the rule as JSON"}),
        ("--fraction", {"type": float, "default": 1.0}),
        ("--limit", {"type": int, "default": PREVIEW_SIZE}),
        (
            "--sentences",
            {"choices": ["serving", "history", "cells"], "default": "serving"},
        ),
        ("model", {"help": "the name to publish under"}),
        ("--epochs", {"type": int, "default": training.EPOCHS}),
        (
            "landing",
            {"help": "folder with one subfolder of arriving files per input table"},
        ),
        (
            "--interval",
            {"help": "such as '1 minute'; without it the stream ends once caught up"},
        ),
        ("stored_table", {"help": "such as history or serving"}),
        ("catalog_name", {"help": "the table's name in the catalog"}),
        ("--name", {"help": "a name in the catalog, which buckets need"}),
        (
            "--buckets",
            {"type": int, "default": 0, "help": "for batches too large to broadcast"},
        ),
        ("--max-ngrams", {"type": int, "nargs": "+", "default": [1, 2]}),
        ("--penalties", {"type": float, "nargs": "+", "default": [1.0, 0.1, 0.01]}),
        (
            "--label",
            {
                "type": _parse_key_value,
                "action": "append",
                "default": [],
                "metavar": "NAME=WORDS",
            },
        ),
        (
            "query",
            {
                "choices": discover_queries(),
                "metavar": "NAME",
                "help": "one of: %(choices)s",
            },
        ),
        ("--output", {"help": "a new folder for the result as Parquet"}),
    ]


def _parameter_names(method: Callable) -> list[str]:
    return list(inspect.signature(method).parameters)[1:]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value
