"""One typed Parquet table per collection, with schema inference and schema evolution."""

import itertools
import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cloakfeed.functions.documents import (
    allow_duplicate_keys,
    exceeds_variant_limits,
    json_type,
    extract_leaf_values,
    members,
    parse_variant,
    shape,
    string_value,
)
from cloakfeed.functions.text import safe_folder_name
from cloakfeed.operators.changes import newest_per_key
from cloakfeed.sinks.table import BatchTable
from cloakfeed.storage import Folder

_COLLECTION_KEY = ["db", "coll"]
_CHANGE_COLUMNS = ("event_id", "doc_id", "op", "source_ts_ms", "ord")
_OVERFLOW_COLUMNS = ("other_values", "unparsed_doc")
_LOADS_SCHEMA = """
    db string, coll string, batch_id bigint, folder string,
    columns array<struct<column_name: string, path: string, column_type: string, filled_rows: bigint>>
"""
_MAX_CONCURRENT_LAYOUTS = 8
_DECIMAL_TYPE = "decimal(38,18)"
_DECIMAL_PATTERN = r"\A-?\d{1,20}(?:\.\d{1,18})?\z"


class _ColumnMetadata(NamedTuple):
    column_name: str
    path: str
    column_type: str
    filled_rows: int


class CollectionTables:
    """Flattens the documents in typed change events into one row per document.

    Nested objects become columns such as ``place_geo_x``, and arrays are stored intact as ``variant``. Numeric
    columns are ``bigint``, widened to ``decimal(38,18)`` if needed; any other type conflict resolves to
    ``variant``. Columns with values that a variant might not preserve use ``json`` (JSON text). Earlier
    loads are never rewritten: their types are widened on read.

    No value is dropped or rounded. Every path gets a column, and text that is not a JSON object is stored in
    ``unparsed_doc``. If documents use IDs as keys, set ``max_columns``: the least frequent paths beyond the
    limit are then stored as JSON text in the ``other_values`` map.
    """

    def __init__(self, spark: SparkSession, path: str, max_columns: int | None = None):
        self._spark = spark
        self._root = Folder.at(spark, path)
        self._max_columns = max_columns
        self._loads = BatchTable(spark, self._root.uri_of("_loads"), _LOADS_SCHEMA)

    def columns(self) -> DataFrame:
        """Return each collection's current columns with their paths, types and non-null counts."""
        return self._latest_columns().select(*_COLLECTION_KEY, F.inline("columns"))

    def read(self, db: str, coll: str) -> DataFrame:
        """Read all rows of a collection using its latest schema."""
        loads_df = self._loads.read().where(
            (F.col("db") == db) & (F.col("coll") == coll)
        )
        schema_col = F.transform(
            "columns", lambda column: F.struct(column.column_name, column.column_type)
        )
        versions_df = loads_df.groupBy(schema_col.alias("layout")).agg(
            F.sort_array(F.collect_list("folder")).alias("folders"),
            F.max("batch_id").alias("last_batch_id"),
        )
        versions = versions_df.orderBy("last_batch_id").collect()
        if not versions:
            raise KeyError(f"no documents of {db}.{coll} were loaded")
        dfs = []
        for version in versions:
            stored_df, types = self._spark.read.parquet(
                *map(self._root.uri_of, version.folders)
            ), dict(version.layout)
            widened = (
                _widen_column(name, types.get(name), dtype).alias(name)
                for name, dtype in versions[-1].layout
            )
            dfs.append(stored_df.select(*_CHANGE_COLUMNS, *widened, *_OVERFLOW_COLUMNS))
        return reduce(DataFrame.union, dfs)

    def load(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch's documents exactly once. Can be passed to ``foreachBatch``."""
        if self._loads.has(batch_id):
            return
        allow_duplicate_keys(self._spark)
        run_id = f"batch-{batch_id}-{uuid.uuid4().hex}"
        staging_path = f"_staging/{run_id}"

        # Each schema needs a separate write. Stage the batch partitioned by table so each write can prune partitions.
        table = F.concat_ws(
            ".", safe_folder_name(F.col("db")), safe_folder_name(F.col("coll"))
        ).alias("table")
        documents_df = events.select(
            table, *_COLLECTION_KEY, *_CHANGE_COLUMNS, "after_doc"
        ).dropna(subset="after_doc")
        documents_df.write.partitionBy("table").parquet(self._root.uri_of(staging_path))
        staged_df = self._spark.read.schema(documents_df.schema).parquet(
            self._root.uri_of(staging_path)
        )

        loads = []
        tables_by_schema = defaultdict(list)
        folders = {}
        for collection in self._tables_to_write(staged_df).collect():
            columns = self._widen(
                [_ColumnMetadata(*row) for row in collection.columns or ()],
                collection.paths or [],
            )
            schema = tuple(sorted(column._replace(filled_rows=0) for column in columns))
            tables_by_schema[schema].append(collection.table)
            folder = folders.setdefault(schema, f"{run_id}/layout-{len(folders)}")
            loads.append(
                (
                    collection.db,
                    collection.coll,
                    batch_id,
                    f"{folder}/table={collection.table}",
                    columns,
                )
            )

        def write_tables(schema: tuple[_ColumnMetadata, ...]) -> None:
            matching_df = staged_df.where(F.col("table").isin(tables_by_schema[schema]))
            flattened_df = _flatten_documents(
                matching_df, schema, is_full=not self._has_room(len(schema))
            )
            flattened_df.write.partitionBy("table").parquet(
                self._root.uri_of(folders[schema])
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_LAYOUTS) as pool:
            inherit_properties = inheritable_thread_target(self._spark)
            for future in [
                pool.submit(inherit_properties(write_tables), schema)
                for schema in folders
            ]:
                future.result()
        self._loads.add(_loads_to_df(self._spark, loads), batch_id)
        self._root.discard_scratch(staging_path)

    def _has_room(self, column_count: int | Column) -> bool | Column:
        return self._max_columns is None or column_count < self._max_columns

    def _latest_columns(self) -> DataFrame:
        return newest_per_key(self._loads.read(), _COLLECTION_KEY, ["batch_id"]).select(
            *_COLLECTION_KEY, "columns"
        )

    def _tables_to_write(self, staged_df: DataFrame) -> DataFrame:
        """Return one row per table with its existing ``columns`` and the batch's candidate column ``paths``."""
        shapes_df = staged_df.groupBy(
            "table", *_COLLECTION_KEY, shape(F.col("after_doc")).alias("shape")
        ).count()
        known_paths_df = self.columns().select(
            *_COLLECTION_KEY, "path", F.lit(True).alias("is_known")
        )
        window = Window.partitionBy("table").orderBy(
            F.isnull("path"), F.desc("is_known"), F.desc("filled"), "path"
        )
        candidate = F.when(
            F.col("path").isNotNull(), F.struct("claim", "path", "types", "filled")
        )
        return (
            shapes_df.select(
                "*",
                F.explode_outer(extract_leaf_values(F.col("shape"))).alias(
                    "path", "value"
                ),
            )
            .groupBy("table", *_COLLECTION_KEY, "path")
            .agg(
                F.collect_set(_infer_column_type(F.col("value"))).alias("types"),
                F.sum("count").alias("filled"),
            )
            .join(known_paths_df, [*_COLLECTION_KEY, "path"], "left")
            .withColumn("claim", F.row_number().over(window))
            .where(F.lit(self._has_room(F.col("claim") - 1)))
            .groupBy("table", *_COLLECTION_KEY)
            .agg(F.sort_array(F.collect_list(candidate)).alias("paths"))
            .join(self._latest_columns(), _COLLECTION_KEY, "left")
        )

    def _widen(
        self, existing: list[_ColumnMetadata], paths: list[Row]
    ) -> list[_ColumnMetadata]:
        columns = {column.path: column for column in existing}
        used_names = {
            "table",
            *_CHANGE_COLUMNS,
            *_OVERFLOW_COLUMNS,
            *(col.column_name.lower() for col in existing),
        }
        for _, path, types, row_count in paths:
            if current := columns.get(path):
                column_type = _get_widest_type({*types, current.column_type})
                columns[path] = _ColumnMetadata(
                    current.column_name,
                    path,
                    column_type,
                    current.filled_rows + row_count,
                )
            elif self._has_room(len(columns)):
                base_name = (
                    re.sub(r"\W+", "_", path.removeprefix("$."), flags=re.ASCII) or "_"
                )
                candidates = itertools.chain(
                    [base_name],
                    (f"{base_name}_{suffix}" for suffix in itertools.count(2)),
                )
                name = next(
                    name for name in candidates if name.lower() not in used_names
                )
                used_names.add(name.lower())
                columns[path] = _ColumnMetadata(
                    name, path, _get_widest_type(set(types)), row_count
                )
        return list(columns.values())


def _loads_to_df(spark: SparkSession, loads: list[tuple]) -> DataFrame:
    rows = pa.array(loads, to_arrow_type(StructType.fromDDL(_LOADS_SCHEMA)))
    return spark.createDataFrame(pa.Table.from_struct_array(rows)).coalesce(1)


def _extract_leaf(document: Column, path: str) -> Column:
    """Extract the leaf at ``path`` directly from a document's parsed members, matching ``extract_leaf_values``."""
    root_key, *nested_keys = (
        re.sub(r"\\([.\\])", r"\1", key)
        for key in re.findall(r"\.((?:\\.|[^.\\])*)", path)
    )
    value = document[root_key]
    if nested_keys:
        value = F.aggregate(
            F.lit(nested_keys), value, lambda parent, key: members(parent)[key]
        )
    return F.when(
        (F.coalesce(F.size(members(value)), F.lit(0)) <= 0) & ~F.is_variant_null(value),
        value,
    )


def _infer_column_type(value: Column) -> Column:
    return (
        F.when(json_type(value).isin("string", "boolean"), json_type(value))
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.rlike(_DECIMAL_PATTERN), _DECIMAL_TYPE)
        .when(exceeds_variant_limits(value), "json")
        .otherwise("variant")
    )


def _get_widest_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types == {"bigint", _DECIMAL_TYPE}:
        return _DECIMAL_TYPE
    return "json" if "json" in types else "variant"


def _cast_from_variant(value: Column, column_type: str) -> Column:
    return F.to_json(value) if column_type == "json" else value.cast(column_type)


def _cast_from_text(value: Column, column_type: str) -> Column:
    match column_type:
        case "json":
            return value
        case "string":
            return string_value(value)
        case "variant":
            return F.parse_json(value)
    return value.cast(column_type)


def _widen_column(name: str, stored_type: str | None, column_type: str) -> Column:
    if stored_type == column_type:
        return F.col(name)
    return _cast_from_variant(
        (F.col(name) if stored_type else F.lit(None)).cast("variant"), column_type
    )


def _flatten_documents(
    documents_df: DataFrame, columns: tuple[_ColumnMetadata, ...], is_full: bool
) -> DataFrame:
    """Flatten documents in the JVM, using Python only if they exceed variant limits or the column limit is reached."""
    text = F.col("after_doc")
    document = F.col("document")
    leaves = F.col("walked")
    parsed_df = documents_df.withColumns(
        {
            "document": members(parse_variant(text)),
            "walked": extract_leaf_values(
                F.when(exceeds_variant_limits(text) | is_full, text)
            ),
        }
    )
    typed_columns = (
        F.when(
            leaves.isNull(),
            _cast_from_variant(_extract_leaf(document, path), column_type),
        )
        .otherwise(_cast_from_text(leaves[path], column_type))
        .alias(name)
        for name, path, column_type, _ in columns
    )
    overflow_values = F.map_filter(
        leaves, lambda path, _: ~path.isin([column.path for column in columns])
    )
    return parsed_df.select(
        "table",
        *_CHANGE_COLUMNS,
        *typed_columns,
        F.when(F.lit(is_full), overflow_values).alias("other_values"),
        F.when(document.isNull() & leaves.isNull(), text).alias("unparsed_doc"),
    )
