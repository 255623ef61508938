"""Mask whole documents or individual fields using an external service."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.documents import (
    allow_duplicate_keys,
    parse_object,
    string_value,
    serialize_object,
    serialize_string,
)
from cloakfeed.operators.envelopes import replace_document
from cloakfeed.operators.skew import (
    SLICE_COLUMN,
    running_sum,
    slice_by_range,
    with_ordered,
)
from cloakfeed.service import Client
from cloakfeed.session import limit_arrow_batches, materialize, new_work_dir

PERSONAL_FIELDS = ("name", "email", "phone")
_WAVE_BYTES_PER_TASK = 64 << 20


def mask_envelopes(envelopes_df: DataFrame, client: Client) -> DataFrame:
    """Replace ``payload.after`` with the service response and add ``lookup``. Supports batch and streaming input.

    Null documents skip the call. If the client flags a failed lookup instead of raising, the document is set
    to null, never left unmasked. The patch, filter and update description are not masked; see ``mask_value_fields``.
    """
    limit_arrow_batches(envelopes_df.sparkSession)
    responses_df = envelopes_df.withColumn(
        "lookup", client.post(F.col("payload.after"))
    )
    return replace_document(responses_df, F.col("lookup.body"))


def mask_column(df: DataFrame, client: Client, column: str = "after_doc") -> DataFrame:
    """Mask a top-level string column, with the same semantics as ``mask_envelopes``."""
    limit_arrow_batches(df.sparkSession)
    return df.withColumn("lookup", client.post(F.col(column))).withColumn(
        column, F.col("lookup.body")
    )


def mask_column_in_order(
    df: DataFrame,
    client: Client,
    group_by: str,
    order_by: str,
    column: str = "after_doc",
) -> DataFrame:
    """Mask ``column`` and add ``emitted_no``, each row's 1-based position in its group's lookup output.

    ``order_by`` must be unique within ``group_by`` and may have gaps. Large groups are split into contiguous
    slices across tasks, each of which emits its results in input order.
    """
    sliced_df = slice_by_range(
        materialize(df), [group_by], [order_by]
    ).sortWithinPartitions(group_by, order_by)
    masked_df = mask_column(sliced_df, client, column).drop("lookup")
    emitted_df = materialize(
        masked_df.withColumn("emitted_at", F.monotonically_increasing_id())
    )
    return with_ordered(
        emitted_df, ["emitted_at"], emitted_no=running_sum(F.lit(1))
    ).drop(SLICE_COLUMN, "emitted_at")


def post_with_concurrency_limit(
    df: DataFrame, client: Client, column: str, max_concurrency: int
) -> DataFrame:
    """Post ``column`` and add ``lookup``, with at most ``max_concurrency`` calls in flight across the cluster.

    Calls run eagerly in sequential waves of normal-sized tasks, and the result is materialized. Each task gets
    a fixed share of the limit, so tasks need no coordination and a retried task repeats only its own calls.
    """
    spark = df.sparkSession
    if max_concurrency < 1:
        raise ValueError("the limit must be at least 1")
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise ValueError(
            "speculative copies of tasks would exceed the limit; turn spark.speculation off"
        )
    limit_arrow_batches(spark)
    num_tasks = min(max_concurrency, spark.sparkContext.defaultParallelism)
    task_capacity, extra_slots = divmod(
        min(max_concurrency, num_tasks * client.capacity), num_tasks
    )
    lookup = dataclasses.replace(
        client, capacity=task_capacity, spare_places=extra_slots
    ).post(F.col(column))
    num_waves = 1 + (df.agg(F.sum(F.octet_length(column))).first()[0] or 0) // (
        num_tasks * _WAVE_BYTES_PER_TASK
    )

    work_dir = new_work_dir(spark, "waves")
    waves_df = df.withColumn(
        "_wave", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_waves))
    )
    waves_df.write.partitionBy("_wave").parquet(f"{work_dir}/waiting")
    pending_df = spark.read.schema(waves_df.schema).parquet(f"{work_dir}/waiting")
    for wave in range(num_waves):
        responses_df = (
            pending_df.filter(F.col("_wave") == wave)
            .drop("_wave")
            .repartition(num_tasks)
            .withColumn("lookup", lookup)
        )
        responses_df.write.parquet(f"{work_dir}/answered", mode="append")
    return spark.read.schema(responses_df.schema).parquet(f"{work_dir}/answered")


def mask_value_fields(events_df: DataFrame, client: Client) -> DataFrame:
    """Mask every change event field that can contain document values, and add their count as ``masked_fields``."""
    limit_arrow_batches(events_df.sparkSession)
    doc_columns = ("after_doc", "patch_doc", "filter_doc")
    request_bodies = [
        F.col(name) for name in (*doc_columns, "update_description.updated_fields")
    ]
    responses = F.col("answers")
    return (
        events_df.withColumn("answers", client.post_each(*request_bodies))
        .withColumns(
            {
                **{name: responses[index] for index, name in enumerate(doc_columns)},
                "update_description": F.col("update_description").withField(
                    "updated_fields", responses[len(doc_columns)]
                ),
                "masked_fields": F.size(F.array_compact(responses)),
            }
        )
        .drop("answers")
    )


def mask_document_fields(
    df: DataFrame,
    client: Client,
    fields: Sequence[str] = PERSONAL_FIELDS,
    column: str = "after_doc",
) -> DataFrame:
    """Mask only the top-level ``fields`` of each document, so that the rest stays usable.

    Strings are replaced with tokens from the service, and non-string values become null. Input that is
    not a JSON object cannot be partially masked, so it is set to null and flagged as ``withheld``.
    ``tokens`` maps each field name to its token. All other fields keep their exact value.
    """
    allow_duplicate_keys(df.sparkSession)
    limit_arrow_batches(df.sparkSession)
    document = F.col("document")
    tokens = F.col("tokens")
    responses = client.post_each(*(string_value(document[field]) for field in fields))
    token_by_field = F.map_from_arrays(
        F.lit(list(fields)),
        F.transform("answers", lambda response: F.get_json_object(response, "$.token")),
    )
    masked_doc = F.transform_values(
        document,
        lambda key, value: F.when(
            key.isin(*fields), serialize_string(tokens[key])
        ).otherwise(value),
    )
    return (
        df.withColumn("document", parse_object(F.col(column)))
        .withColumn("answers", responses)
        .withColumn("tokens", token_by_field)
        .withColumns(
            {
                "withheld": F.col(column).isNotNull() & document.isNull(),
                column: serialize_object(masked_doc),
            }
        )
        .drop("document", "answers")
    )
