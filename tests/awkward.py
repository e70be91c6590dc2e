"""Synthetic warehouse of edge cases that still conform to the table schemas.

It contains deliberately malformed text, numeric boundary values and frequent ties in totals. To simulate
data skew, a third of the sales, raw lines and change records are duplicates of a single row.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    make_store_row,
    make_raw_record,
    make_sale_row,
)
from tillroll.queries.defaults import END, START
from tillroll.schemas import TABLE_SCHEMAS

LONG_MAX, INT_MAX = 2**63 - 1, 2**31 - 1
MONEY_MAX = "9999999999999999.99"

_EDGE_CASE_KEYS = [
    None,
    -3,
    0,
    1,
    2,
    7,
    10,
    11,
    100,
    4000000017,
    LONG_MAX,
    -LONG_MAX - 1,
]
_EDGE_CASE_DATE_KEYS = [
    None,
    -LONG_MAX - 1,
    -5,
    0,
    2440588,
    START - 1,
    END,
    END + 1,
    END + 200,
    LONG_MAX,
    *range(START, END, 41),
]
_EDGE_CASE_QUANTITIES = [None, -INT_MAX - 1, -2, 0, 1, 1, 2, 2, 3, 5, INT_MAX]
_EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "0.25",
    "1",
    "-1",
    "15.5",
    "-20",
    "10000000",
    "-12345678.9",
]
_MALFORMED_NUMBERS = [
    "S13",
    "NaN",
    "12,50",
    "3.5",
    "7\xa0",
    "٧",
    "7\u2028",
    "\x0b7",
    "1e16",
    "-",
    ".",
    "9" * 30,
    '"7"',
]
_NUMBER_FORMAT_VARIANTS = [
    "007",
    "+2",
    "-0",
    "1.5E2",
    "2e-3",
    ".5",
    "1.",
    "0.005",
    "-0.005",
]
_WHITESPACE_VARIANTS = [" ", "\t", "\r", "\n", "\f", "  \t"]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "ab",
    "AB",
    "ab ",
    "Süd",
    "Ａ",
    "\U0001f600",
    'a "b", c',
]


def write_warehouse(warehouse_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each table as three Parquet files, so that queries cannot rely on a single partition."""
    for name, schema in TABLE_SCHEMAS.items():
        (warehouse_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(
                make_arrow_table(schema, rows),
                warehouse_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return warehouse_dir


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    hot_key_sale = make_sale_row(
        day=START + 41, item=7, store=7, ticket=7, quantity=1, profit="0.25"
    )

    def make_amount() -> str | None:
        return (
            choice([MONEY_MAX, f"-{MONEY_MAX}"])
            if rng.random() < 0.01
            else choice(_EDGE_CASE_AMOUNTS)
        )

    def make_sale() -> dict:
        ticket = choice(_EDGE_CASE_KEYS) if rng.random() < 0.1 else rng.randrange(300)
        return make_sale_row(
            day=choice(_EDGE_CASE_DATE_KEYS),
            item=choice([*_EDGE_CASE_KEYS, *range(20, 40)]),
            store=choice([*_EDGE_CASE_KEYS, *range(20, 30)]),
            ticket=ticket,
            quantity=choice(_EDGE_CASE_QUANTITIES),
            profit=make_amount(),
            ss_customer_sk=choice(_EDGE_CASE_KEYS),
            ss_net_paid=make_amount(),
            ss_ext_wholesale_cost=make_amount(),
            ss_ext_list_price=make_amount(),
        )

    def fuzz_field(value: object) -> str:
        if rng.random() < 0.06:
            return choice([*_MALFORMED_NUMBERS, *_NUMBER_FORMAT_VARIANTS])
        return "" if value is None else str(value)

    def make_fuzzed_record() -> str:
        text = make_raw_record(
            **{
                name: fuzz_field(value)
                for name, value in choice([make_sale(), choice(sales)]).items()
            }
        )
        return choice(
            [
                *[text] * 12,
                text[:-1],
                text + "more|fields",
                text[: rng.randrange(len(text))],
            ]
        )

    def make_sales_line() -> str:
        records = [make_fuzzed_record() for _ in range(choice([0, 1, 1, 1, 1, 2, 5]))]
        return (
            choice(["", *_WHITESPACE_VARIANTS])
            + choice(_WHITESPACE_VARIANTS).join(records)
            + choice(["", *_WHITESPACE_VARIANTS])
        )

    def make_store_line() -> str:
        fields = [
            fuzz_field(choice(_EDGE_CASE_KEYS)),
            "id",
            "",
            "",
            "",
            choice(_EDGE_CASE_NAMES) or "a\rb",
            fuzz_field(choice(_EDGE_CASE_QUANTITIES)),
        ]
        return "|".join(
            [*fields, *[choice(_EDGE_CASE_NAMES) or ""] * 22][
                : choice([0, 3, 7, 25, 29, 29, 29])
            ]
        )

    def make_totals_line() -> str:
        total = choice(
            [
                *_EDGE_CASE_AMOUNTS,
                "0.125",
                "-0.125",
                "15.500000000000002",
                "-3.6E-12",
                "1.23456789E7",
                "1.005",
                "9e15",
            ]
        )
        fields = [
            fuzz_field(choice([*_EDGE_CASE_KEYS, *range(20, 40)])),
            fuzz_field(total),
            choice(["", "checked"]),
        ]
        return choice(["", " "]) + choice(["\t", "\t", *_WHITESPACE_VARIANTS]).join(
            fields[: choice([0, 1, *[3] * 20])]
        )

    def make_timestamp() -> datetime:
        return datetime(1998, 1, 15) + timedelta(
            days=41 * rng.randrange(30), seconds=choice([0, 86399, 86400])
        )

    def make_change_record(change_id: int) -> dict:
        sale = hot_key_sale if change_id % 3 == 0 else make_sale()
        key = make_sale_row(
            ticket=sale["ss_ticket_number"] or 1, item=sale["ss_item_sk"] or 1
        )
        is_deleted = rng.random() < 0.3
        return {
            "change_id": change_id,
            "arrived_at": make_timestamp(),
            "is_deleted": is_deleted,
            **({} if is_deleted else sale),
            **key,
        }

    def add_unique_ids(id_col: str, rows: list[dict]) -> list[dict]:
        return [
            {id_col: row_id, **row}
            for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
        ]

    sales = [make_sale() for _ in range(1200)]
    lines = [make_sales_line() for _ in range(600)]
    changes = [make_change_record(change_id) for change_id in range(450)]
    reports = [
        None,
        "Top_Stores",
        "",
        *["top_stores", "top_items", "top_days", "store_employees"] * 3,
    ]
    kinds = [
        *["store_profit", "item_quantity", "day_profit"] * 4,
        "Store_Profit",
        "",
        "a/b=c d%",
        "007",
        "été",
    ]
    return {
        "store_sales": [*sales, *sales[:60], *[hot_key_sale] * 600, {}],
        "store_sales_text": add_unique_ids(
            "line_id",
            [
                {
                    "file_name": choice(_EDGE_CASE_NAMES[1:]),
                    "delivered_at": make_timestamp(),
                    "line": line,
                }
                for line in [
                    *lines,
                    *lines[:60],
                    *[make_raw_record(**hot_key_sale)] * 300,
                ]
            ],
        ),
        "store_sales_changes": [*changes, *changes[:40]],
        "store": [
            make_store_row(
                choice(_EDGE_CASE_KEYS),
                choice(_EDGE_CASE_QUANTITIES),
                s_store_id=choice(_EDGE_CASE_NAMES),
                s_state=choice(_EDGE_CASE_NAMES),
            )
            for _ in range(30)
        ],
        "store_text": add_unique_ids(
            "line_id", [{"line": make_store_line()} for _ in range(60)]
        ),
        "totals_archive": add_unique_ids(
            "line_id",
            [
                {
                    "run_id": choice([-1, 2, LONG_MAX]),
                    "kind": choice(kinds),
                    "line": make_totals_line(),
                }
                for _ in range(1500)
            ],
        ),
        "report_requests": add_unique_ids(
            "request_id",
            [
                {
                    "report": choice(reports),
                    "row_limit": choice([None, -1, 0, 1, 3, 3, 17, 17, INT_MAX]),
                    "start_date_sk": choice(_EDGE_CASE_DATE_KEYS[:16]),
                    "end_date_sk": choice([*_EDGE_CASE_DATE_KEYS, LONG_MAX, LONG_MAX]),
                }
                for _ in range(120)
            ],
        ),
    }
