"""Call an external model for each row of a table, persisting responses to avoid paying for repeat calls."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from mealmill.operators.skew import repartition_small_scan
from mealmill.sources.scratch import materialize
from mealmill.sources.stored import StoredTable


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings for model calls, and the commit size that bounds work lost on interruption."""

    calls_per_task: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    rows_per_commit: int = 1_000_000


def process_requests(
    requests: DataFrame,
    model: Callable,
    response_field: StructField,
    table: StoredTable,
    policy: CallPolicy = CallPolicy(),
) -> None:
    """Call ``model`` on the executors for each request with no response in ``table``, and store the results.

    The fields of the ``arguments`` struct column are passed to the model positionally. That column is replaced by
    ``response_field`` and ``error_text``, which is set if every attempt raised. A rerun retries failed requests.
    Results are committed in batches, so an interruption loses at most one batch. Results for new requests are
    appended to avoid rewriting existing data.
    """
    schema = StructType(
        [
            *requests.drop("arguments").schema,
            response_field,
            StructField("error_text", StringType()),
        ]
    )
    response_type = to_arrow_type(response_field.dataType)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for record_batch in record_batches:
                call_args = zip(
                    *[
                        field.to_pylist()
                        for field in record_batch["arguments"].flatten()
                    ]
                )
                results = list(
                    pool.map(
                        lambda arguments: _call_with_retries(model, arguments, policy),
                        call_args,
                    )
                )
                yield (
                    record_batch.drop_columns("arguments")
                    .append_column(
                        response_field.name,
                        pa.array([value for value, _ in results], response_type),
                    )
                    .append_column(
                        "error_text",
                        pa.array([error for _, error in results], pa.string()),
                    )
                )

    def apply_model(batch: DataFrame) -> DataFrame:
        return batch.select(requests.columns).mapInArrow(process_partition, schema)

    if table.exists():
        failed_requests = requests.join(
            table.read().where("error_text IS NOT NULL"), list(table.key), "left_semi"
        )
        for batch in _split_into_batches(
            failed_requests, table.key, policy.rows_per_commit
        ):
            table.upsert(apply_model(batch))
    for batch in _split_into_batches(
        table.unseen(requests), table.key, policy.rows_per_commit
    ):
        table.append(apply_model(batch))
    table.start_from(requests.sparkSession.createDataFrame([], schema))


def _split_into_batches(
    requests: DataFrame, key_cols: Sequence[str], batch_size: int
) -> list[DataFrame]:
    batch_count = ceil(requests.count() / batch_size)
    if not batch_count:
        return []
    partitioned = materialize(
        requests.withColumn("wave", pmod(F.hash(*key_cols), lit(batch_count))), "wave"
    )
    return [
        repartition_small_scan(partitioned.where(col("wave") == batch_id).drop("wave"))
        for batch_id in range(batch_count)
    ]


def _call_with_retries(
    model: Callable, arguments: Sequence, policy: CallPolicy
) -> tuple[object, str | None]:
    for attempt in range(1, policy.attempts + 1):
        try:
            return model(*arguments), None
        except Exception as error:
            if attempt == policy.attempts:
                return None, f"{type(error).__name__}: {error}"
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
    raise ValueError("A call policy needs at least one attempt.")
