"""The factory's operational tables: their declared schemas and data quality rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.functions.literals import sql_name
from plantflow.operators.validation import ForeignKeyRule, RowRule, Rule


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema and data quality rules for one operational table.

    `label` is the table name in the operational database. `columns` maps the business columns to
    their silver types, primary key first, and `day` names the event date column.
    Retention age is measured from `day`, or from `ages_from` if the table has no event date.
    `source_types` holds columns that the source adds or types differently, and `source_names`
    maps declared column names to aliases that a source may use.
    """

    name: str
    label: str
    columns: Mapping[str, str]
    day: str | None = None
    ages_from: str = "recorded_at"
    rules: tuple[Rule, ...] = ()
    source_types: Mapping[str, str] = field(default_factory=dict)
    source_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def parent_rules(self) -> list[ForeignKeyRule]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKeyRule)]

    @property
    def source_columns(self) -> dict[str, str]:
        return {**self.columns, **self.source_types}

    @property
    def source_schema(self) -> str:
        return _as_ddl(self.source_columns)

    @property
    def silver_schema(self) -> str:
        return _as_ddl(self.columns)

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"silver_{self.name}_quarantine"

    def with_source_types(self, df: DataFrame) -> DataFrame:
        """Rename and cast columns to match the declared source schema."""
        return self._conform(df, self.source_columns)

    def with_silver_types(self, df: DataFrame) -> DataFrame:
        """Rename and cast the business columns to match the silver schema."""
        return self._conform(df, {**self.source_columns, **self.columns})

    def name_in(self, df: DataFrame, name: str) -> str:
        """Resolve a declared column name to its actual name in the raw `df`."""
        (column,) = (
            column
            for column, declared_name in self._matched(df).items()
            if declared_name == name
        )
        return column

    def source_column(self, df: DataFrame, name: str) -> Column:
        """Resolve a declared column in the raw `df` and cast it to its source type."""
        return F.expr(
            f"try_cast({sql_name(self.name_in(df, name))} AS {self.source_columns[name]})"
        )

    def age_day(self, df: DataFrame) -> Column:
        """Return the date from which retention age is measured for each row of the raw `df`."""
        return F.to_date(self.source_column(df, self.day or self.ages_from))

    def _matched(self, df: DataFrame) -> dict[str, str | None]:
        """Map each column to its declared name, ignoring case and underscores (e.g. `WorkOrderID`)."""
        declared_names = {_normalize_name(name): name for name in self.source_columns}
        declared_names |= {
            _normalize_name(alias): name for name, alias in self.source_names.items()
        }
        return {
            column: declared_names.get(_normalize_name(column)) for column in df.columns
        }

    def _conform(self, df: DataFrame, types: Mapping[str, str]) -> DataFrame:
        """Rename and cast the declared columns and pass the others through. Failed casts become null."""
        if types.items() <= set(df.dtypes):
            return df
        column_mapping = self._matched(df)
        missing = [name for name in self.columns if name not in column_mapping.values()]
        if missing:
            raise ValueError(
                f"{self.name} lacks the columns {missing}; it has {df.columns}"
            )
        return df.selectExpr(
            *(
                (
                    f"try_cast({sql_name(column)} AS {types[name]}) AS {name}"
                    if name
                    else sql_name(column)
                )
                for column, name in column_mapping.items()
            )
        )


def _as_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


_RECORDED_AT_COLUMN = {"recorded_at": "timestamp_ntz"}

PLANTS = Entity(
    "plants",
    "Plants",
    {"plant_id": "bigint", "plant_name": "string", "plant_location": "string"},
    source_names={"plant_location": "Location"},
)

PRODUCTS = Entity(
    "products",
    "Products",
    {"product_id": "bigint", "product_name": "string", "category": "string"},
)

SUPPLIERS = Entity(
    "suppliers",
    "Suppliers",
    {"supplier_id": "bigint", "supplier_name": "string", "supplier_region": "string"},
    source_names={"supplier_region": "Region"},
)

# Each rule takes the name it is logged under, then the reason stored with a quarantined row.
# Dashboards filter on both strings. A row that violates several rules gets the first reason.
WORK_ORDERS = Entity(
    "workorders",
    "WorkOrders",
    {
        "work_order_id": "bigint",
        "product_id": "bigint",
        "plant_id": "bigint",
        "planned_quantity": "int",
        "planned_start_date": "date",
        "planned_end_date": "date",
    },
    ages_from="planned_end_date",
    rules=(
        RowRule(
            "PlannedQuantity_not_null",
            "PlannedQuantity is NULL",
            broken_when="planned_quantity IS NULL",
            category="completeness",
        ),
        RowRule(
            "PlannedQuantity_positive",
            "PlannedQuantity <= 0",
            broken_when="planned_quantity <= 0",
        ),
        RowRule(
            "EndDate_after_StartDate",
            "PlannedEndDate < PlannedStartDate",
            broken_when="planned_end_date < planned_start_date",
        ),
    ),
    source_types=_RECORDED_AT_COLUMN,
)

RUNS = Entity(
    "productionruns",
    "ProductionRuns",
    {
        "production_run_id": "bigint",
        "work_order_id": "bigint",
        "actual_quantity": "int",
        "scrap_quantity": "int",
        "run_date": "date",
    },
    day="run_date",
    rules=(
        RowRule(
            "ActualQuantity_nonnegative",
            "ActualQuantity < 0",
            broken_when="actual_quantity < 0",
        ),
        RowRule(
            "ScrapQuantity_nonnegative",
            "ScrapQuantity < 0",
            broken_when="scrap_quantity < 0",
        ),
        ForeignKeyRule(
            "WorkOrderID_exists",
            "WorkOrderID not found in silver_workorders",
            column="work_order_id",
            parent=WORK_ORDERS.name,
        ),
    ),
    source_types=_RECORDED_AT_COLUMN,
)

INSPECTIONS = Entity(
    "qualityinspections",
    "QualityInspections",
    {
        "inspection_id": "bigint",
        "production_run_id": "bigint",
        "defect_type": "string",
        "defect_count": "int",
        "inspection_date": "date",
    },
    day="inspection_date",
    rules=(
        RowRule(
            "DefectCount_not_null",
            "DefectCount is NULL",
            broken_when="defect_count IS NULL",
            category="completeness",
        ),
        RowRule(
            "DefectCount_nonnegative", "DefectCount < 0", broken_when="defect_count < 0"
        ),
        ForeignKeyRule(
            "ProductionRunID_exists",
            "ProductionRunID not found in silver_productionruns",
            column="production_run_id",
            parent=RUNS.name,
        ),
    ),
    source_types=_RECORDED_AT_COLUMN,
)

# The defect types on the inspectors' standard list. The column also accepts free text.
DEFECT_TYPES = (
    "Blister",
    "Burr",
    "Chip",
    "Dent",
    "Flash",
    "Porosity",
    "Rust",
    "ShortFill",
)

INVENTORY = Entity(
    "inventory",
    "Inventory",
    {
        "inventory_id": "bigint",
        "product_id": "bigint",
        "plant_id": "bigint",
        "quantity_on_hand": "int",
        "last_updated": "date",
    },
    day="last_updated",
    rules=(
        RowRule(
            "QuantityOnHand_nonnegative",
            "QuantityOnHand < 0",
            broken_when="quantity_on_hand < 0",
        ),
        ForeignKeyRule(
            "ProductID_exists",
            "ProductID not found in products",
            column="product_id",
            parent=PRODUCTS.name,
        ),
        ForeignKeyRule(
            "PlantID_exists",
            "PlantID not found in plants",
            column="plant_id",
            parent=PLANTS.name,
        ),
    ),
    source_types={"last_updated": "timestamp_ntz", **_RECORDED_AT_COLUMN},
)

ORDER_CHANGES = Entity(
    "workorder_changes",
    "WorkOrderChanges",
    {
        "change_id": "bigint",
        **WORK_ORDERS.columns,
        "is_deleted": "boolean",
        "changed_at": "timestamp_ntz",
    },
    source_types=_RECORDED_AT_COLUMN,
)

EXPORT_LINES = Entity(
    "run_export_lines",
    "RunExportLines",
    {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
)

MASTER_DATA = (PLANTS, PRODUCTS, SUPPLIERS)
# Parent tables come before their children.
PRODUCTION_CHAIN = (WORK_ORDERS, RUNS, INSPECTIONS)
TRANSACTION_TABLES = (*PRODUCTION_CHAIN, INVENTORY)
SOURCE_TABLES = MASTER_DATA + TRANSACTION_TABLES
ENTITIES_BY_NAME = {
    entity.name: entity for entity in (*SOURCE_TABLES, ORDER_CHANGES, EXPORT_LINES)
}
