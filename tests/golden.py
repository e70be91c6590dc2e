"""Golden dataset: a small synthetic input batch with hand-computed results for the four reports."""

from tests.builders import make_raw_record

START, END = 2451000, 2451002

SALES_LINES = [
    make_raw_record(day=2451000, item=1, store=2, quantity=5, profit="10.00"),
    make_raw_record(day=2451001, item=2, store=2, quantity=3, profit="5.50"),
    make_raw_record(day=2451002, item=10, store=10, quantity=7, profit="15.50"),
    make_raw_record(day=2451000, item=2, store=3, quantity=4, profit="7.25"),
    make_raw_record(day=2451001, item=3, store=3, quantity=1, profit="-7.25"),
    make_raw_record(day=2451002, item=3, store=4, quantity=2, profit="-20.00"),
    make_raw_record(day=2451001, store=5, quantity=9, profit="12345678.90"),
    make_raw_record(day=2451000, item=1, quantity=6, profit="1.00"),
    make_raw_record(day=2451002, item=4, store=7, profit="0.10"),
    make_raw_record(
        day=2451002, item=4, store=7, quantity=2, profit="0.20"
    ).removesuffix("|"),
    make_raw_record(day=2451001, item=5, store=6, quantity=1),
    make_raw_record(item=1, store=2, quantity=50, profit="99.00"),
    make_raw_record(day=2450999, item=1, store=2, quantity=50, profit="99.00"),
    make_raw_record(day=2451003, item=1, store=2, quantity=50, profit="99.00"),
]

STORE_LINES = [
    "2|||||north side|200|",
    "2|||||north side annex|50|",
    "3|||||breaks even|30|",
    "4|||||no head count||",
    "7|||||small|70|",
    "9|||||no sales|90|",
    "10|||||south side|100|",
    "|||||no key|5|",
]

TOP_STORES = [
    (1, 5, "12345678.90"),
    (2, 10, "15.50"),
    (3, 2, "15.50"),
    (4, 7, "0.30"),
    (5, 3, "0.00"),
    (6, 4, "-20.00"),
]
TOP_ITEMS = [(1, 1, 11), (2, 10, 7), (3, 2, 7), (4, 3, 3), (5, 4, 2), (6, 5, 1)]
TOP_DAYS = [(1, 2451001, "12345677.15"), (2, 2451000, "18.25"), (3, 2451002, "-4.20")]
STORE_EMPLOYEES = [
    (1, 2, "15.50", 250),
    (2, 4, "-20.00", 0),
    (3, 5, "12345678.90", 0),
    (4, 7, "0.30", 70),
    (5, 10, "15.50", 100),
]

EXPECTED_REPORT_LINES = {
    "top_stores": [
        "ss_store_sk_5          |        \t1.23456789E7",
        "ss_store_sk_10         |       \t15.5",
        "ss_store_sk_2          |        \t15.5",
        "ss_store_sk_7          |        \t0.3",
        "ss_store_sk_3          |        \t0.0",
        "ss_store_sk_4          |        \t-20.0",
    ],
    "top_items": [
        "ss_item_sk_1            |        \t11",
        "ss_item_sk_10           |       \t7",
        "ss_item_sk_2            |        \t7",
        "ss_item_sk_3            |        \t3",
        "ss_item_sk_4            |        \t2",
        "ss_item_sk_5            |        \t1",
    ],
    "top_days": [
        "ss_sold_date_sk_2451001    |  \t1.234567715E7",
        "ss_sold_date_sk_2451000    |  \t18.25",
        "ss_sold_date_sk_2451002    |  \t-4.2",
    ],
    "store_employees": [
        "2\t|    15.50            |  250",
        "4\t|    -20.00           |  0",
        "5\t|    12345678.90      |  0",
        "7\t|    0.30             |  70",
        "10\t|    15.50            |  100",
    ],
}
