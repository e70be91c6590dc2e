"""Expressions and subqueries shared by the reference SQL statements."""

from tillroll.queries.defaults import END, START


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """Build an expression that parses an integer field, yielding NULL if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"


def money(text: str, sql_type: str = "DECIMAL(18,2)") -> str:
    """Build an expression that parses a money field, yielding NULL if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def place(total: str, key: str, partition_by: str = "") -> str:
    """Build a window expression that ranks rows by `total` descending, breaking ties by `key` cast to a string."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return (
        f"row_number() OVER ({partition_clause}ORDER BY {total} DESC, {key}::VARCHAR)"
    )


def format_money_sql(total: str) -> str:
    """Build an expression that formats a total as it appears in the ranking reports."""
    digits = f"(abs({total}) * 100)::HUGEINT::VARCHAR"
    return f"""CASE WHEN abs({total}) < 10000000 THEN {total}::DOUBLE::VARCHAR
        ELSE if({total} < 0, '-', '') || left({digits}, 1) || '.' || substr({digits}, 2, 1)
             || rtrim(substr({digits}, 3), '0') || 'E' || (length({digits}) - 3) END"""


def ranking_line_sql(key: str, formatted_total: str, width: int) -> str:
    """Build an expression that formats one line of a ranking report."""
    key_length = f"length({key}::VARCHAR)"
    return f"""'{key}_' || {key} || repeat(' ', {width} - {key_length}) || '|' || repeat(' ', 9 - {key_length})
        || chr(9) || {formatted_total}"""


_SPLIT_RECORDS_SQL = r"regexp_extract_all(line, '[^ \t\r\n\f]+')"

IN_DATE_RANGE = f"ss_sold_date_sk BETWEEN {START} AND {END}"

SALES_RECORDS = f"""(
    SELECT *, {integer("f[1]")} AS ss_sold_date_sk, {integer("f[3]")} AS ss_item_sk,
           {integer("f[8]")} AS ss_store_sk, {integer("f[10]")} AS ss_ticket_number,
           {integer("f[11]", "INTEGER")} AS ss_quantity, {money("f[23]")} AS ss_net_profit
    FROM (SELECT *, string_split(record_text, '|') AS f
          FROM (SELECT line_id, file_name, delivered_at, unnest({_SPLIT_RECORDS_SQL}) AS record_text,
                       generate_subscripts({_SPLIT_RECORDS_SQL}, 1) AS record_no
                FROM store_sales_text)))"""

IS_VALID_RECORD = """len(f) >= 23
    AND (f[1] = '' OR ss_sold_date_sk IS NOT NULL) AND (f[3] = '' OR ss_item_sk IS NOT NULL)
    AND (f[8] = '' OR ss_store_sk IS NOT NULL) AND (f[11] = '' OR ss_quantity IS NOT NULL)
    AND (f[23] = '' OR ss_net_profit IS NOT NULL)"""

STORE_RECORDS = f"""(
    SELECT f, {integer("f[1]")} AS s_store_sk, {integer("f[7]", "INTEGER")} AS s_number_employees
    FROM (SELECT string_split(line, '|') AS f FROM store_text))"""

SAVED_TOTALS = f"""(
    SELECT line_id, run_id, kind, group_key,
           (floor(amount * 100 + 0.5)::BIGINT::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS total
    FROM (SELECT *, {integer("w[1]")} AS group_key, {money("w[2]", "DOUBLE")} AS amount
          FROM (SELECT *, {_SPLIT_RECORDS_SQL} AS w FROM totals_archive))
    WHERE group_key IS NOT NULL AND abs(amount) < 1e16)"""

CORRECTED_SALES = """(
    SELECT * FROM store_sales ANTI JOIN store_sales_changes USING (ss_ticket_number, ss_item_sk)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, arrived_at, is_deleted) FROM store_sales_changes
    QUALIFY row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY change_id DESC) = 1
        AND NOT is_deleted)"""


def profit_totals_sql(
    keys: str, sales: str = "store_sales", dated: str = IN_DATE_RANGE
) -> str:
    """Build a subquery of `net_profit` and `sale_rows`, grouped by the comma-separated `keys`."""
    return f"""(
        SELECT {keys}, sum(ss_net_profit)::DECIMAL(28,2) AS net_profit, count(*) AS sale_rows FROM {sales}
        WHERE {dated} AND {_not_null_sql(keys)} AND ss_net_profit IS NOT NULL GROUP BY ALL)"""


def quantity_totals_sql(
    keys: str, sales: str = "store_sales", dated: str = IN_DATE_RANGE
) -> str:
    """Build a subquery of `quantity` and `sale_rows`, grouped by the comma-separated `keys`."""
    return f"""(
        SELECT {keys}, sum(ss_quantity)::BIGINT AS quantity, count(*) AS sale_rows FROM {sales}
        WHERE {dated} AND {_not_null_sql(keys)} AND ss_quantity IS NOT NULL GROUP BY ALL)"""


def head_counts_sql(stores: str = "store") -> str:
    """Build a subquery that sums employees per store key as `heads`."""
    return f"""(
        SELECT s_store_sk, sum(s_number_employees)::BIGINT AS heads FROM {stores}
        WHERE s_store_sk IS NOT NULL AND s_number_employees IS NOT NULL GROUP BY ALL)"""


def with_employees_sql(totals: str, stores: str = "store") -> str:
    """Build a subquery that left joins store totals to head counts, adding `employees` (0 if unmatched)."""
    return f"""(
        SELECT totals.*, coalesce(heads, 0) AS employees
        FROM {totals} AS totals LEFT JOIN {head_counts_sql(stores)} ON ss_store_sk = s_store_sk)"""


def unpivot_measures_sql(sales: str = "store_sales") -> str:
    """Build a subquery that unpivots each sale into one `group_key` and `amount` row per ranking."""
    return f"""(
        SELECT 'top_stores' AS report, 'store_profit' AS kind, ss_sold_date_sk,
               ss_store_sk AS group_key, ss_net_profit AS amount FROM {sales}
        UNION ALL SELECT 'top_items', 'item_quantity', ss_sold_date_sk, ss_item_sk, ss_quantity FROM {sales}
        UNION ALL SELECT 'top_days', 'day_profit', ss_sold_date_sk, ss_sold_date_sk, ss_net_profit FROM {sales})"""


def rank_changes_sql(before: str, after: str, key: str, total: str) -> str:
    """Build a query that full outer joins two sets of totals and compares each key's rank in them."""
    return f"""
        SELECT {key}, coalesce(earlier.{total}, 0) AS {total}_before, coalesce(later.{total}, 0) AS {total}_after,
               earlier.place AS place_before, later.place AS place_after, earlier.place - later.place AS places_gained
        FROM (SELECT *, {place(total, key)} AS place FROM {before}) AS earlier
        FULL JOIN (SELECT *, {place(total, key)} AS place FROM {after}) AS later USING ({key})"""


def _not_null_sql(keys: str) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
