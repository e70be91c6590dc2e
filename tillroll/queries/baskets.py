"""Market basket analysis: frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import baskets
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START
from tillroll.sources.warehouse import read_sales_for_range


def frequent_item_sets(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Return itemsets of any size that appear on at least five tickets and at least 0.1% of all tickets."""
    return baskets.frequent_item_sets(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


FREQUENT_ITEM_SETS_SQL = f"""
WITH RECURSIVE contents AS (
    SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
    WHERE {sql.IN_DATE_RANGE} AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
needed AS (SELECT greatest(5, (count(DISTINCT ticket) + 999) // 1000) AS baskets FROM contents),
held AS (
    (SELECT ticket, [item] AS items FROM contents
     QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT baskets FROM needed))
    UNION ALL
    (SELECT ticket, list_append(items, item) FROM held JOIN contents USING (ticket) WHERE item > items[-1]
     QUALIFY count(*) OVER (PARTITION BY items, item) >= (SELECT baskets FROM needed)))
SELECT array_to_string(items, ',') AS item_keys, len(items)::INTEGER AS set_size, count(*) AS baskets
FROM held GROUP BY items
"""


def item_association_rules(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Return single-consequent association rules with at least 50% confidence, along with their lift."""
    return baskets.association_rules(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


ITEM_ASSOCIATION_RULES_SQL = f"""
WITH item_sets AS MATERIALIZED (
    SELECT string_split(item_keys, ',')::BIGINT[] AS items, baskets FROM ({FREQUENT_ITEM_SETS_SQL})),
splits AS (SELECT items, baskets, unnest(items) AS then_item FROM item_sets)
SELECT array_to_string(given.items, ',') AS if_items, then_item, splits.baskets,
       splits.baskets / given.baskets AS confidence,
       confidence * (SELECT count(DISTINCT ss_ticket_number) FROM store_sales
                     WHERE {sql.IN_DATE_RANGE} AND ss_item_sk IS NOT NULL) / alone.baskets AS lift
FROM splits JOIN item_sets AS given ON given.items = [item FOR item IN splits.items IF item <> then_item]
JOIN item_sets AS alone ON alone.items = [then_item]
WHERE splits.baskets * 2 >= given.baskets
"""
