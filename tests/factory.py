"""Builders for synthetic source records.

Each builder returns a valid record by default, so tests override only the relevant fields.
"""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from plantflow.entities import (
    ENTITIES_BY_NAME,
    EXPORT_LINES,
    INSPECTIONS,
    INVENTORY,
    ORDER_CHANGES,
    PLANTS,
    PRODUCTS,
    RUNS,
    SUPPLIERS,
    WORK_ORDERS,
    Entity,
)

Record = tuple[Entity, dict]

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def timestamp_at(day_number: int, hours: float = 0) -> datetime:
    """Return the timestamp `hours` after midnight on `day(day_number)`."""
    return datetime(2023, 12, 31) + timedelta(days=day_number, hours=hours)


def plant(plant_id=1, name="North", location="Harbour") -> Record:
    return _record(PLANTS, plant_id, name, location)


def product(product_id=1, name="Hinge", category="Fittings") -> Record:
    return _record(PRODUCTS, product_id, name, category)


def supplier(supplier_id=1, name="Forge", region="West") -> Record:
    return _record(SUPPLIERS, supplier_id, name, region)


def order(
    order_id=1,
    product_id=1,
    plant_id=1,
    quantity=100,
    start=day(1),
    end=day(5),
    recorded=timestamp_at(1),
) -> Record:
    return _record(
        WORK_ORDERS, order_id, product_id, plant_id, quantity, start, end, recorded
    )


def run(
    run_id=1, order_id=1, actual=50, scrap=5, on=day(2), recorded=timestamp_at(2)
) -> Record:
    return _record(RUNS, run_id, order_id, actual, scrap, on, recorded)


def inspection(
    inspection_id=1, run_id=1, kind="Dent", count=2, on=day(3), recorded=timestamp_at(3)
) -> Record:
    return _record(INSPECTIONS, inspection_id, run_id, kind, count, on, recorded)


def reading(
    reading_id=1,
    product_id=1,
    plant_id=1,
    quantity=10,
    taken=timestamp_at(1, 8),
    recorded=timestamp_at(1, 9),
) -> Record:
    return _record(
        INVENTORY, reading_id, product_id, plant_id, quantity, taken, recorded
    )


def change(
    change_id=1, order_id=1, deleted=False, made=timestamp_at(4), **order_values
) -> Record:
    _, values = order(order_id, **order_values)
    return ORDER_CHANGES, values | {
        "change_id": change_id,
        "is_deleted": deleted,
        "changed_at": made,
    }


def export_line(line_id: int, text: str | None) -> Record:
    return _record(EXPORT_LINES, line_id, "terminal.csv", text)


class InMemorySource:
    """A source backed by in-memory records. Entities with no records are read as empty tables."""

    def __init__(self, spark: SparkSession, *records: Record):
        self._spark = spark
        self._records = records

    def read(self, entity: Entity) -> DataFrame:
        return self._spark.createDataFrame(
            _arrow_table(entity, self._records), entity.source_schema
        )


def to_dataframe(spark: SparkSession, *records: Record) -> DataFrame:
    """Create a DataFrame from records of a single entity."""
    entity, _ = records[0]
    return InMemorySource(spark, *records).read(entity)


def write_folder(folder: Path, records: Iterable[Record]) -> str:
    """Write every source table to the folder as Parquet, including empty tables."""
    records = list(records)
    folder.mkdir(exist_ok=True)
    for name, entity in ENTITIES_BY_NAME.items():
        pyarrow.parquet.write_table(
            _arrow_table(entity, records), folder / f"{name}.parquet"
        )
    return str(folder)


def edge_case_records(seed: int = 7) -> list[Record]:
    """Generate a small dataset with every data quality issue the source allows.

    Includes duplicate IDs, orphaned foreign keys, key skew (a third of child rows reference ID 1)
    and random nulls. Timestamps span a leap day and the start of North American daylight saving time.
    """
    rng = random.Random(seed)
    long_name = "Ü" * 100

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def skewed_id(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)

    def random_fk(max_id: int) -> int | None:
        return maybe_null(skewed_id(max_id))

    def random_date() -> date | None:
        return maybe_null(day(rng.choice([-1, 1, 2, 31, 32, 59, 60, 61, 70])))

    def random_timestamp() -> datetime:
        return timestamp_at(
            rng.choice([30, 31, 32, 60, 61, 62, 70]),
            rng.choice([0, 2, 2.5, 2.75, 23.99]),
        )

    def random_quantity() -> int | None:
        return maybe_null(
            rng.choices(
                [-3, 0, rng.randint(1, 9), rng.randint(10, 500), 2**31 - 1],
                [2, 5, 8, 14, 1],
            )[0]
        )

    def random_order_fields() -> dict:
        start = random_date()
        end = maybe_null(
            rng.choice([day(-5), start, day(61), day(75), date(2099, 12, 31)])
        )
        foreign_keys = {"product_id": random_fk(9), "plant_id": random_fk(6)}
        return foreign_keys | {
            "quantity": random_quantity(),
            "start": start,
            "end": end,
        }

    defect_types = [
        "Dent",
        " dent ",
        "RUST",
        "Burr",
        "ShortFill",
        "",
        "\tChip",
        "欠け",
        long_name + "a",
        long_name + "b",
    ]
    order_variants = [random_order_fields() for _ in range(4)]
    records = [
        *(
            plant(plant_id, name)
            for plant_id, name in enumerate(
                ["North", "North", None, long_name + "!"], start=1
            )
        ),
        plant(2, "north "),
        plant(3, None),
        *(
            product(
                product_id,
                f"Part {product_id}",
                maybe_null(rng.choice(["Seals", "SEALS ", ""])),
            )
            for product_id in range(1, 8)
        ),
        product(1, long_name + "a"),
        product(1, long_name + "b"),
        product(2, "🔩"),
        *(supplier(skewed_id(4), maybe_null("Forge")) for _ in range(6)),
        *(
            order(
                rng.randint(1, 40), **random_order_fields(), recorded=random_timestamp()
            )
            for _ in range(70)
        ),
        *[order(1, recorded=timestamp_at(30))] * 3,
        order(1, plant_id=2, recorded=timestamp_at(30)),
        *(
            run(
                rng.randint(1, 90),
                random_fk(44),
                random_quantity(),
                random_quantity(),
                random_date(),
                random_timestamp(),
            )
            for _ in range(140)
        ),
        run(1, recorded=timestamp_at(30)),
        *(
            inspection(
                rng.randint(1, 150),
                random_fk(95),
                maybe_null(rng.choice(defect_types)),
                random_quantity(),
                random_date(),
                random_timestamp(),
            )
            for _ in range(200)
        ),
        *(
            reading(
                rng.randint(1, 120),
                random_fk(8),
                random_fk(5),
                random_quantity(),
                maybe_null(random_timestamp()),
                random_timestamp(),
            )
            for _ in range(160)
        ),
        *(
            change(
                change_id,
                skewed_id(46),
                rng.random() < 0.25,
                random_timestamp(),
                **rng.choice(order_variants),
                recorded=random_timestamp(),
            )
            for change_id in rng.sample(range(500), 60)
        ),
    ]
    # Most of these export lines are intentionally malformed.
    lines = [
        None,
        " ",
        ",".join(RUNS.columns),
        "1,2,3,4,2024-02-29",
        " +1 ,,-3,4,2024-02-29T10",
        "1;2",
        "1,2,3,4,5,6",
    ]
    lines += [
        "1,2,2147483648,4,2024-02-30",
        "1,2,3.0,４,0000-01-01",
        "1,\t2,3,4,2024-2-9",
        "1,2,3,4\n,2024-02-29\n",
    ]
    lines += [
        "1,2,3,4,0001-01-01",
        "1,2,3,4,1582-10-10",
        "00000000000000000000001,-0,3,4,9999-12-31 x",
    ]
    return (
        records
        + rng.sample(records, 50)
        + [export_line(line_id, text) for line_id, text in enumerate(lines)]
    )


def _record(entity: Entity, *values) -> Record:
    return entity, dict(zip(entity.source_columns, values, strict=True))


def _arrow_table(entity: Entity, records: Iterable[Record]) -> pyarrow.Table:
    schema = pyarrow.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in entity.source_columns.items()
        }
    )
    return pyarrow.Table.from_pylist(
        [values for record_entity, values in records if record_entity is entity], schema
    )
