"""Erase former customers and their search accounts from the archived logs and contract links."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from viewlens.functions.content import is_customer
from viewlens.operators.joins import join_null_safe, join_skewed
from viewlens.plans.archive import archived_table
from viewlens.search.households import current_contracts
from viewlens.sinks.tables import StoredTable
from viewlens.storage.workspace import materialize, drop_scratch_tables

log = logging.getLogger(__name__)

# Customer ID column of each table. The links are erased last so that rerunning an interrupted
# erasure resolves the same users.
CUSTOMER_COLUMNS = {
    "content_log": "_source.Contract",
    "content_late": "_source.Contract",
    "search_log": "user_id",
    "user_contracts": "user_id",
}


@dataclass(frozen=True)
class ErasureResult:
    """An erasure's audit report and the folders that the archive owner must still delete.

    ``account`` reports ``rows_erased``, ``rows_left`` and ``customers_left`` for each table and day
    that had rows. The erasure is complete only once all ``folders_to_delete`` are deleted.
    """

    account: DataFrame
    folders_to_delete: list[str]


def erase_customers(archive_path: str, requests: DataFrame) -> ErasureResult:
    """Erase each ``Contract`` in ``requests`` from the archive tables in ``CUSTOMER_COLUMNS``.

    Deletes the contract's viewing records and all links to it, plus the searches and links of users
    whose latest link is to that contract. Null and '0' contracts are ignored. Only affected
    partitions are rewritten, and the operation is idempotent.

    Superseded table versions still contain erased rows. Those written in this run are removed. This
    library never deletes an earlier run's output, so any such folders are returned instead.
    """
    spark = requests.sparkSession
    tables = {
        name: archived_table(spark, archive_path, name) for name in CUSTOMER_COLUMNS
    }
    counts_before = {
        name: materialize(_group_by_day(table).count())
        for name, table in tables.items()
    }

    contracts = (
        requests.select("Contract").filter(is_customer(col("Contract"))).distinct()
    )
    contracts = materialize(contracts)
    current_links = current_contracts(tables["user_contracts"].read())
    users = materialize(
        join_skewed(current_links, contracts, "Contract", "left_semi").select("user_id")
    )

    audits, folders_to_delete = [], []
    for name, customer_col in CUSTOMER_COLUMNS.items():
        erasure_keys = {customer_col: users if customer_col == "user_id" else contracts}
        if name == "user_contracts":
            erasure_keys["contract"] = contracts
        _erase_rows(tables[name], erasure_keys)
        folders_to_delete += tables[name].remove_superseded()
        audits.append(_build_erasure_audit(name, tables[name], counts_before[name]))
    drop_scratch_tables(contracts, users)

    if folders_to_delete:
        log.warning(
            "%d folders of earlier runs must still be deleted", len(folders_to_delete)
        )
    return ErasureResult(
        materialize(reduce(DataFrame.union, audits)), folders_to_delete
    )


def _partition_date(table: StoredTable) -> Column:
    return (col(table.partition_by) if table.partition_by else lit(None)).cast("date")


def _group_by_day(table: StoredTable) -> GroupedData:
    return table.read().groupBy(_partition_date(table).alias("Date"))


def _flag_for_erasure(df: DataFrame, erasure_keys: dict[str, DataFrame]) -> DataFrame:
    """Add a ``_goes`` flag, true if any column in ``erasure_keys`` matches one of its keys."""
    df = df.withColumn("_goes", lit(False))
    for column, keys in erasure_keys.items():
        lookup = keys.toDF("_value").withColumn("_listed", lit(True))
        df = join_skewed(df.withColumn("_value", col(column)), lookup, "_value", "left")
        df = df.withColumn("_goes", coalesce("_listed", "_goes")).drop(
            "_value", "_listed"
        )
    return df


def _erase_rows(table: StoredTable, erasure_keys: dict[str, DataFrame]) -> None:
    affected_dates = (
        _flag_for_erasure(table.read(), erasure_keys)
        .filter("_goes")
        .select(_partition_date(table))
        .distinct()
    )
    if not (days := [row[0] for row in affected_dates.collect()]):
        return
    df = table.read(days if table.partition_by else None)
    retained_rows = (
        _flag_for_erasure(df, erasure_keys).filter("NOT _goes").select(*df.columns)
    )
    if table.partition_by:
        table.replace_partitions(retained_rows, days)
    else:
        table.overwrite(retained_rows, table.notes())


def _build_erasure_audit(
    name: str, table: StoredTable, counts_before: DataFrame
) -> DataFrame:
    customers_left = count_distinct(CUSTOMER_COLUMNS[name]).alias("customers_left")
    counts_after = _group_by_day(table).agg(
        count("*").alias("rows_left"), customers_left
    )
    joined = join_null_safe(counts_before, counts_after, ["Date"], "left").fillna(0)
    rows_erased = (col("count") - col("rows_left")).alias("rows_erased")
    return joined.select(
        lit(name).alias("table_name"), "Date", rows_erased, *counts_after.columns[1:]
    )
