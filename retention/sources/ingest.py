"""Incremental, exactly-once loading of landed files into bronze tables.

A bronze table is its *base* (rows loaded before, e.g. the given bronze
table) plus numbered *loads* kept in the store.  Every load:

1. finds the landed files whose name no bronze row carries yet (files load
   once by name);
2. parses their lines and overwrites the partition ``load_id=<n>``;
3. commits by appending one row per file to the load log.

Readers only see committed loads, so a load that stopped between steps 2
and 3 is invisible and is simply redone (same ``load_id``, same files) by
the next run.  A run with no new file writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retention.operators.quality import Rule
from retention.sources.landing import RESCUED, json_fields, parse_csv_lines, parse_json_lines
from retention.sources.store import Store

LOG_SCHEMA = "load_id bigint, source_file string, landed_at timestamp_ntz, rows bigint"
BASE_LOAD = -1  # load id under which the base table's files are recorded


@dataclass
class BronzeFeed:
    """One bronze table: a base DataFrame plus committed loads in ``store``."""

    store: Store
    name: str
    base: DataFrame
    kind: str  # "json" or "csv"
    added: StructType | None = None  # columns added by schema evolution

    @property
    def schema(self) -> StructType:
        """The bronze schema: base columns, evolved columns, then ``_rescued_data``."""
        fields = [f for f in self.base.schema.fields if f.name != RESCUED]
        known = {f.name for f in fields}
        fields += [f for f in (self.added.fields if self.added else []) if f.name not in known]
        return StructType(fields + [StructField(RESCUED, StringType(), True)])

    def evolve(self, added: StructType) -> "BronzeFeed":
        """The same table with extra columns: later loads parse them instead of
        rescuing them, and older rows read NULL in them."""
        return BronzeFeed(self.store, self.name, self.base, self.kind, added)

    def _with_rescue(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """``df`` in the bronze schema (then ``keep``): missing columns, such as
        evolved ones or the rescue column, read NULL."""
        return df.select(*[
            F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ], *keep)

    @property
    def log_name(self) -> str:
        return f"{self.name}_loads"

    def log(self) -> DataFrame:
        if not self.store.exists(self.log_name):
            return self.store.spark.createDataFrame([], LOG_SCHEMA)
        return self.store.read(self.log_name)

    def last_load_id(self) -> int:
        """The highest committed load id, -1 before the first load."""
        if not self.store.exists(self.log_name):
            return BASE_LOAD
        last = self.log().agg(F.max("load_id")).first()[0]
        return BASE_LOAD if last is None else int(last)

    def committed_load_ids(self) -> list[int]:
        """Ids of committed loads (one per load, so a short list); the base is not a load."""
        if not self.store.exists(self.log_name):
            return []
        ids = self.log().filter(F.col("load_id") > BASE_LOAD).select("load_id").distinct().collect()
        return sorted(r[0] for r in ids)

    def load_log(self) -> DataFrame:
        """Files added by loads (not the base), with their load id and rows."""
        return self.log().filter(F.col("load_id") > BASE_LOAD)

    def loads(self) -> DataFrame:
        """Rows of committed loads only."""
        if not self.store.exists(self.name):
            return self.store.spark.createDataFrame([], self.schema)
        committed = self.load_log().select("load_id").distinct()
        rows = self.load_rows().join(committed, "load_id", "left_semi")
        return self._with_rescue(rows)

    def load_rows(self) -> DataFrame:
        """Every written load partition with its ``load_id``; loads written before
        and after a schema change are read with their schemas merged."""
        return self.store.spark.read.option("mergeSchema", True).parquet(self.store.path(self.name))

    def read(self) -> DataFrame:
        """The whole bronze table: base rows (nothing rescued) and committed loads."""
        return self._with_rescue(self.base).unionByName(self.loads())

    def register_base(self) -> None:
        """Record the base table's files in the load log (as load -1), once.

        Afterwards the set of loaded files comes from the log alone, so a
        refresh never rescans the base table to learn what is loaded.
        """
        if self.store.exists(self.log_name):
            return
        files = self.base.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        self.store.append(
            files.select(F.lit(BASE_LOAD).cast("bigint").alias("load_id"), "source_file", "landed_at", "rows"),
            self.log_name,
        )

    def loaded_files(self) -> DataFrame:
        """Names of files already in bronze (base and committed loads)."""
        self.register_base()
        return self.log().select("source_file").distinct()

    def new_lines(self, landed: DataFrame) -> DataFrame:
        """Landed lines of files not yet loaded."""
        return landed.join(self.loaded_files(), "source_file", "left_anti")

    def parse(self, lines: DataFrame) -> DataFrame:
        """Bronze rows from landed lines, in the bronze column order."""
        if self.kind == "json":
            # Columns that arriving files brought take any value; those of the base table keep to their kind.
            gained = frozenset(
                f.name for f in (self.added or []) if f.name not in self.base.columns and isinstance(f.dataType, StringType))
            parsed = parse_json_lines(lines, json_fields(self.schema), any_kind=gained)
        else:
            text_columns = [c for c in json_fields(self.schema).names]
            parsed = parse_csv_lines(lines, text_columns)
        return parsed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def load(self, landed: DataFrame, rules: list[Rule] | None = None) -> dict:
        """Load every new file of ``landed``; returns the load id, files and rule counts."""
        pending = self.new_lines(landed)
        if pending.isEmpty():
            return {"load_id": None, "files": 0, "rows": 0, "counts": {}}
        load_id = self.last_load_id() + 1
        self.store.overwrite_partition(self.parse(pending), self.name, "load_id", load_id)
        written = self.store.spark.read.parquet(f"{self.store.path(self.name)}/load_id={load_id}")
        exprs = [F.count(F.lit(1)).alias("rows")]
        for r in rules or []:
            exprs.append(F.count_if(~r.passes()).alias(f"failed_{r.name}"))
        committed = written.groupBy("source_file", "landed_at").agg(*exprs)
        # Files whose lines were all blank still count as loaded.
        files = pending.select("source_file", "landed_at").distinct()
        log_rows = files.join(committed, ["source_file", "landed_at"], "left").select(
            F.lit(load_id).cast("bigint").alias("load_id"),
            "source_file",
            "landed_at",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
        self.store.append(log_rows, self.log_name)
        totals = written.agg(*exprs).first().asDict()
        return {
            "load_id": load_id,
            "rows": int(totals["rows"]),
            "counts": {k: int(v) for k, v in totals.items() if k != "rows"},
        }
