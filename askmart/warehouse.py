"""Access warehouse models by name, either derived from the sources or read from stored tables."""

from collections.abc import Collection, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askmart.functions.times import DEFAULT_RUN_DATE
from askmart.models import incremental, questions, tags
from askmart.models.registry import CORE_MODELS, MARTS, MODELS, STAGING
from askmart.session import run_concurrently
from askmart.sources.files import files_mark, create_scratch_folder
from askmart.sources.partitions import BUCKET, Partitioning
from askmart.sources.readers import read_source
from askmart.sources.tables import StoredTable

# Layers for tables that are not models: audit for logs and check results, live for streaming output.
AUDIT, LIVE = "audit", "live"

QUESTION_MARTS = ("fact_question", "dim_question")


class NotPublishedError(LookupError):
    """Raised when a required model is neither stored nor derivable from the sources."""


class Warehouse:
    """The models of one forum, accessed by name: ``warehouse["dim_question"]`` is a DataFrame.

    A model is derived from the raw tables in ``source_dir`` until it is published, and is read
    from ``<output_dir>/<layer>/<name>`` from then on. Without an ``output_dir``, tables are written
    to a scratch directory that exists for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        output_dir: str | None = None,
        run_date: date = DEFAULT_RUN_DATE,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.run_date = run_date
        self._output_dir = output_dir
        self._output_lock = Lock()
        self._tables: dict[str, StoredTable] = {}
        self._published: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str, run_date: date = DEFAULT_RUN_DATE
    ) -> "Warehouse":
        """Open the warehouse that earlier runs published under ``output_dir``."""
        return cls(spark, None, output_dir, run_date).use_stored()

    @property
    def output_dir(self) -> str:
        """The root directory for stored tables; defaults to a lazily created scratch directory."""
        with self._output_lock:
            self._output_dir = self._output_dir or create_scratch_folder(self.spark)
        return self._output_dir

    def use_stored(self, names: Collection[str] = MODELS) -> "Warehouse":
        """Mark the named models that have a stored table as published, so reads use that table."""
        if self._output_dir:
            self._published.update(name for name in names if self.table(name).exists())
        return self

    def is_published(self, name: str) -> bool:
        """Return whether a model is read from its stored table."""
        return name in self._published

    def __getitem__(self, name: str) -> DataFrame:
        if name != "dim_question":
            return self.own_rows(name)
        volumes = self.group_volumes().read() if self.has_group_volumes() else None
        dimension = questions.with_group_volume(self.own_rows(name), volumes)
        return dimension.select(*questions.DIMENSION_COLUMNS)

    def own_rows(self, name: str) -> DataFrame:
        """Return a model in its storage schema, which for ``dim_question`` excludes the volume."""
        return (
            self.table(name).read() if name in self._published else self._derive(name)
        )

    def source(self, name: str) -> DataFrame:
        """Read a raw source table."""
        if self.source_dir is None:
            raise NotPublishedError(
                f"a model over {name} is not published in {self.output_dir}"
            )
        return read_source(self.spark, name, self.source_dir)

    def snapshot_mark(self) -> str:
        """Return a fingerprint of the raw question files for change detection."""
        return files_mark(self.source("posts_questions"))

    def table(self, name: str, layer: str | None = None, **layout) -> StoredTable:
        """Return a model's stored table or, given a ``layer`` and ``layout``, any other table."""
        if layer is None:
            layer, _, _, key, partitioning, file_order = MODELS[name]
            layout = {
                "key": key,
                "partitioning": partitioning,
                "file_order": file_order,
            }
        path = f"{self.output_dir}/{layer}/{name}"
        if path not in self._tables:
            self._tables.setdefault(path, StoredTable(self.spark, path, **layout))
        return self._tables[path]

    def group_volumes(self) -> StoredTable:
        """Return the tag group volumes, stored separately so a new question updates only one row.

        The table is labelled with the version of the dimension it was computed from.
        """
        by_group = Partitioning(BUCKET, questions.GROUP_KEY, is_scattered=True)
        return self.table(
            "tag_group_volumes", MARTS, key=[by_group.column], partitioning=by_group
        )

    def has_group_volumes(self) -> bool:
        """Return whether the stored volumes are up to date with the published dimension."""
        if not self.is_published("dim_question"):
            return False
        return self.group_volumes().state().label == self._versions("dim_question")

    def count_group_volumes(self) -> None:
        """Recompute and store the tag group volumes from the stored dimension if they are stale."""
        volumes = self.group_volumes()
        version = self._versions("dim_question")
        if volumes.state().label != version:
            volumes.replace(
                questions.group_volumes(self.table("dim_question").read()), version
            )
        volumes.finish_publishing()

    def publish(self, name: str) -> DataFrame:
        """Fully rebuild a model, overwrite its stored table and return the result."""
        self._build(name)
        return self[name]

    def publish_all(self, names: Collection[str]) -> None:
        """Publish the named models, staging first, since the rest depend only on staging models."""
        staging_models = [name for name in names if MODELS[name].layer == STAGING]
        for group in (
            staging_models,
            [name for name in names if name not in staging_models],
        ):
            run_concurrently(self.spark, self._build, group)

    def publish_missing(self, names: Collection[str] = CORE_MODELS) -> "Warehouse":
        """Reuse the stored tables of the named models and build only the missing ones."""
        self.use_stored(names)
        self.publish_all([name for name in names if not self.is_published(name)])
        return self

    def store(self, name: str, df: DataFrame, load_label: str = "") -> None:
        """Overwrite a model with ``df``; ``load_label`` names the last load it includes, if any."""
        metadata = {"snapshot": self.snapshot_mark()} if name == "stg_questions" else {}
        self.table(name).replace(df, load_label, **metadata)
        self._published.add(name)
        if name == "dim_question":
            self.count_group_volumes()

    def publish_question_star(self) -> None:
        """Materialize the join of the published question fact and dimension to avoid query shuffles.

        The table is labelled with the versions of both, and is ignored once either changes.
        """
        attributes = set(questions.DIMENSION_COLUMNS) - {
            "title",
            *questions.FACT_COLUMNS,
        }
        if self._stored_star() is None:
            joined = self._join_question_marts(sorted(attributes))
            self.table("question_star", MARTS).replace(
                joined, self._versions(*QUESTION_MARTS)
            )

    def create_views(self, names: Collection[str] = CORE_MODELS) -> None:
        """Expose models to ``spark.sql`` as temporary views under their own names."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def question_versions(
        self, columns: Sequence[str], as_of: date | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged snapshot (id and ``columns``) and changes, loaded up to ``as_of`` if set."""
        snapshot = self._derive("stg_questions").select(
            *dict.fromkeys(["question_id", *columns])
        )
        changes = self._derive("stg_changes")
        return snapshot, changes.filter(col("load_date") <= as_of) if as_of else changes

    def current_questions(
        self, columns: Sequence[str], as_of: date | None = None
    ) -> DataFrame:
        """Return the latest of each question's ``question_versions``, excluding deleted questions."""
        return incremental.current_questions(*self.question_versions(columns, as_of))

    def question_star(
        self, columns: Collection[str], keep_unmatched: bool = False
    ) -> DataFrame:
        """Return the question fact with the requested dimension columns.

        Unpublished marts are projections of the same staged row and need no join. Published marts
        can get out of sync; a question missing from the dimension is kept only if ``keep_unmatched``.
        """
        attributes = sorted(set(columns) - set(questions.FACT_COLUMNS))
        if not attributes:
            return self["fact_question"]
        if all(map(self.is_published, QUESTION_MARTS)):
            df = self._stored_star()
            if df is None or not set(attributes) <= set(df.columns):
                df = self._join_question_marts(attributes)
            df = df if keep_unmatched else df.filter("is_matched")
        else:
            df = questions.with_tag_group(self["stg_questions"])
            df = (
                questions.with_group_volume(df)
                if questions.VOLUME_COLUMN in attributes
                else df
            )
        return df.select(*questions.FACT_COLUMNS, *attributes)

    def tag_star(self, columns: Collection[str]) -> DataFrame:
        """Return tag measures that can be summed by the requested tag fact and dimension columns.

        If the fact is unpublished, individual tag occurrences are used, since aggregating by day
        first would add a shuffle. Measures are rolled up before joining the dimension, whose own
        ``tag_name`` (null for an unlisted tag) is exposed as ``catalog_name``.
        """
        if self.is_published("fact_tag_daily"):
            facts = self["fact_tag_daily"]
        else:
            facts = tags.with_tag_day_id(
                tags.explode_tag_occurrences(self["stg_questions"])
            )
        attributes = sorted(set(columns) - set(facts.columns))
        if not attributes:
            return facts
        totals = tags.sum_tag_measures(
            facts, *sorted({"tag_name", *columns} - set(attributes))
        )
        dimension = self["dim_tags"].withColumn("catalog_name", col("tag_name"))
        return totals.join(
            dimension.select("tag_name", *attributes), "tag_name", "left"
        )

    def _derive(self, name: str) -> DataFrame:
        model = MODELS[name]
        inputs = [
            self[dep] if dep in MODELS else self.source(dep) for dep in model.inputs
        ]
        return (
            model.build(*inputs) if inputs else model.build(self.spark, self.run_date)
        )

    def _build(self, name: str) -> None:
        """Build and store a model with its inputs' latest load label (empty for the raw snapshot)."""
        stored_inputs = map(
            self.table, self._published.intersection(MODELS[name].inputs)
        )
        load_label = max((table.state().label for table in stored_inputs), default="")
        self.store(name, self._derive(name), load_label)

    def _join_question_marts(self, attributes: Sequence[str]) -> DataFrame:
        read_model = (
            self.__getitem__ if questions.VOLUME_COLUMN in attributes else self.own_rows
        )
        is_matched = lit(True).alias("is_matched")
        dimension = read_model("dim_question").select(
            "question_id", *attributes, is_matched
        )
        return self["fact_question"].join(dimension, "question_id", "left")

    def _stored_star(self) -> DataFrame | None:
        star_table = self.table("question_star", MARTS)
        return (
            star_table.read()
            if star_table.state().label == self._versions(*QUESTION_MARTS)
            else None
        )

    def _versions(self, *names: str) -> str:
        return "-".join(self.table(name).state().version for name in names)
