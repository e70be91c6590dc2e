"""Definitions of the three measures that the reports aggregate."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, LongType

from tillroll.schemas import DAY, ITEM, PROFIT, QUANTITY, STORE, TOTAL_TYPE


@dataclass(frozen=True)
class Measure:
    """A sales column summed over a grouping key.

    Attributes:
        report: name of the ranking report, used in requests and output directories.
        kind: name of the persisted totals.
        key: sales column to group by.
        value: sales column to sum.
        total: name of the aggregated output column.
        total_type: data type of the aggregated output column.
        key_width: width of the key in the printed ranking, in characters.
    """

    report: str
    kind: str
    key: str
    value: str
    total: str
    total_type: DataType
    key_width: int

    @property
    def label(self) -> str:
        """The prefix for each key in the printed ranking."""
        return f"{self.key}_"


STORE_PROFIT = Measure(
    "top_stores", "store_profit", STORE, PROFIT, "net_profit", TOTAL_TYPE, key_width=11
)
ITEM_QUANTITY = Measure(
    "top_items", "item_quantity", ITEM, QUANTITY, "quantity", LongType(), key_width=13
)
DAY_PROFIT = Measure(
    "top_days", "day_profit", DAY, PROFIT, "net_profit", TOTAL_TYPE, key_width=11
)

MEASURES = (STORE_PROFIT, ITEM_QUANTITY, DAY_PROFIT)

# The fourth report is not a ranking: it lists profit and employee count by store key.
STORE_REPORT = "store_employees"
