"""Base measures shared by the gold layer, reports and models.

A run gets its plant and product from its work order, and an inspection from its run's work order.
When a parent id is duplicated, a child row is counted once per clean parent row.

Totals are pre-aggregated before each join, which reduces a standing order or a continuous run to
one row per day. Only metrics that need run-level detail join individual runs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.entities import INSPECTIONS, INVENTORY, PRODUCTS, RUNS, WORK_ORDERS
from plantflow.functions.text import normalize_label
from plantflow.layers import Layers
from plantflow.operators.joins import has_hot_key, lookup_join
from plantflow.operators.sums import count_copies, roll_up_to_parent, sum_by

PLANT_PRODUCT = ("plant_id", "product_id")
DAILY_GRAIN = ("date", *PLANT_PRODUCT)
# Maps each total to the run column it sums.
OUTPUT_TOTALS = {
    "total_actual_qty": "actual_quantity",
    "total_scrap_qty": "scrap_quantity",
}
OUTPUT_MEASURES = tuple(OUTPUT_TOTALS)
SCRAP_RATE_SQL = (
    "if(total_actual_qty = 0, 0D, try_divide(total_scrap_qty, total_actual_qty))"
)

# Maps output column names to their source columns or expressions.
Columns = Mapping[str, Column | str]


def aggregate_by_order_attributes(
    layers: Layers, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Join `df` to clean work orders on `work_order_id` and sum by `group_cols` and the orders' `order_cols`."""
    partial_sums = roll_up_to_parent(
        df, layers.silver(WORK_ORDERS), "work_order_id", group_cols, order_cols
    )
    return sum_by(partial_sums, [*group_cols, *order_cols])


def output_totals(
    layers: Layers,
    group_by: Columns,
    order_cols: Sequence[str] = PLANT_PRODUCT,
    runs: DataFrame | None = None,
    totals: Columns = OUTPUT_TOTALS,
) -> DataFrame:
    """Sum `totals` over clean runs by the run columns `group_by` and the work order columns `order_cols`.

    Pass `runs` to aggregate a subset of runs, which must already pass their row-level rules.
    """
    return sum_by(
        partial_output_totals(layers, group_by, order_cols, runs, totals),
        [*group_by, *order_cols],
    )


def partial_output_totals(
    layers: Layers,
    group_by: Columns,
    order_cols: Sequence[str] = PLANT_PRODUCT,
    runs: DataFrame | None = None,
    totals: Columns = OUTPUT_TOTALS,
) -> DataFrame:
    """Return partial sums per work order and group that add up to `output_totals`."""
    # Sampling caller-supplied runs for hot keys can be expensive, so pre-aggregate all of them.
    runs, is_hot_key = (
        (layers.screened(RUNS), _is_hot_order(layers)) if runs is None else (runs, None)
    )
    amounts = _select_with_aliases(runs, "work_order_id", {**group_by, **totals})
    return roll_up_to_parent(
        amounts,
        layers.silver(WORK_ORDERS),
        "work_order_id",
        list(group_by),
        order_cols,
        is_hot_key,
    )


def daily_output(layers: Layers, runs: DataFrame | None = None) -> DataFrame:
    """Return output totals per `date`, plant and product, optionally limited to `runs`."""
    return output_totals(layers, {"date": "run_date"}, runs=runs)


def order_defects(layers: Layers, group_by: Columns) -> DataFrame:
    """Return partial `total_defects` sums of valid inspections by `group_by`, with each run's `work_order_id`."""
    defects = _select_with_aliases(
        layers.screened(INSPECTIONS),
        "production_run_id",
        {**group_by, "total_defects": "defect_count"},
    )
    runs = layers.screened(RUNS)
    is_hot_key = has_hot_key("production_run_id", defects, runs)
    return roll_up_to_parent(
        defects,
        runs,
        "production_run_id",
        list(group_by),
        ["work_order_id"],
        is_hot_key,
    )


def defect_totals(
    layers: Layers, group_by: Columns, order_cols: Sequence[str] = PLANT_PRODUCT
) -> DataFrame:
    """Return `total_defects` of clean inspections by `group_by` and the work order columns `order_cols`."""
    return sum_by(
        partial_defect_totals(layers, group_by, order_cols), [*group_by, *order_cols]
    )


def partial_defect_totals(
    layers: Layers, group_by: Columns, order_cols: Sequence[str] = PLANT_PRODUCT
) -> DataFrame:
    """Return partial sums per work order and group that add up to `defect_totals`."""
    defects = order_defects(layers, group_by)
    orders = layers.silver(WORK_ORDERS)
    return roll_up_to_parent(
        defects,
        orders,
        "work_order_id",
        list(group_by),
        order_cols,
        _is_hot_order(layers),
    )


def defects_per_run(layers: Layers) -> DataFrame:
    """Return `run_defects` for every run id with a valid inspection, whether or not the run itself is valid."""
    defects = layers.screened(INSPECTIONS).selectExpr(
        "production_run_id", "defect_count AS run_defects"
    )
    return sum_by(defects, ["production_run_id"])


def runs_with_defects(layers: Layers) -> DataFrame:
    """Return screened runs with the `run_defects` for their id, or null if never inspected."""
    return lookup_join(
        layers.screened(RUNS), defects_per_run(layers), ["production_run_id"], "left"
    )


def productive_runs(layers: Layers) -> DataFrame:
    """Return screened runs with positive output, for which the scrap rate is defined."""
    return layers.screened(RUNS).filter("actual_quantity > 0")


def join_runs_to_orders(
    layers: Layers,
    order_cols: Sequence[str] = PLANT_PRODUCT,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return clean runs, optionally limited to `runs`, with the `order_cols` of their work order.

    Identical duplicates of a work order do not fan out the join. Their count is returned in `copies`.
    """
    orders = count_copies(layers.silver(WORK_ORDERS), ["work_order_id", *order_cols])
    return lookup_join(
        layers.screened(RUNS) if runs is None else runs, orders, ["work_order_id"]
    )


def scrap_rates(layers: Layers) -> DataFrame:
    """Return `plant_id`, scrap `rate` and `copies` for every clean run with positive output."""
    runs = join_runs_to_orders(layers, ["plant_id"], productive_runs(layers))
    return runs.selectExpr(
        "plant_id", "try_divide(scrap_quantity, actual_quantity) AS rate", "copies"
    )


def product_categories(layers: Layers) -> DataFrame:
    """Return exactly one normalized `category` per product id, for joins that must not fan out."""
    normalized_category = F.nullif(normalize_label("category"), F.lit(""))
    return (
        layers.silver(PRODUCTS)
        .groupBy("product_id")
        .agg(F.min(normalized_category).alias("category"))
    )


def stock_readings(layers: Layers) -> DataFrame:
    """Return `date`, plant, product and `qty_on_hand` for every clean inventory reading."""
    readings = layers.silver(INVENTORY)
    return readings.selectExpr(
        "last_updated AS date", *PLANT_PRODUCT, "quantity_on_hand AS qty_on_hand"
    )


def daily_stock(layers: Layers) -> DataFrame:
    """Sum `qty_on_hand` over clean inventory readings by `date`, plant and product."""
    return sum_by(stock_readings(layers), DAILY_GRAIN)


def stock_levels(layers: Layers) -> DataFrame:
    """Return daily stock, excluding readings with a null date."""
    return daily_stock(layers).filter("date IS NOT NULL")


def _is_hot_order(layers: Layers) -> Column | None:
    return has_hot_key(
        "work_order_id", layers.screened(RUNS), layers.silver(WORK_ORDERS)
    )


def _select_with_aliases(df: DataFrame, key: str, columns: Columns) -> DataFrame:
    return df.select(key, *columns.values()).toDF(key, *columns)
