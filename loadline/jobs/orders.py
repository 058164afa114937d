"""Queue assignment requests for orders created externally, for example by a dispatcher."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, size
from pyspark.sql.types import ArrayType

from loadline.jobs.result import JobResult, finish_job
from loadline.operators.ordered import with_exclusive_prefix_sum
from loadline.sinks import outbox
from loadline.workspace import materialize


def queue_orders(
    orders: DataFrame, folder: str, position_col: str = "roster_seq"
) -> JobResult:
    """Queue one request per parcel id in each order, skipping those queued by an earlier run.

    An order assigns one id or an array of ids, in a ``product_ids`` or ``product_id`` column, to
    ``driver_id``. Requests are numbered by the orders' unique ``position_col``, then by array index.
    """
    id_col = "product_ids" if "product_ids" in orders.columns else "product_id"
    ids = (
        col(id_col)
        if isinstance(orders.schema[id_col].dataType, ArrayType)
        else array(id_col)
    )
    ids = coalesce(ids.cast("array<bigint>"), array()).alias("ids")
    normalized_orders = materialize(
        orders.select(position_col, col("driver_id").cast("bigint"), ids)
    )
    requests = materialize(
        with_exclusive_prefix_sum(
            normalized_orders, [], [position_col], size("ids"), "before"
        )
        .select("*", posexplode("ids").alias("index", "product_id"))
        .select(
            (col("before") + col("index") + 1).alias("request_no"),
            position_col,
            (col("index") + 1).alias("item_no"),
            "driver_id",
            "product_id",
            outbox.assignment_payload(),
        )
    )
    new_count = outbox.enqueue_new_requests(
        requests, folder, [position_col, "item_no", "payload"]
    )
    return finish_job(
        "Order assignment", requests, requests=requests.count(), new_requests=new_count
    )
