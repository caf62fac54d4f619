"""Data quality audits of the viewing log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    when,
)
from pyspark.sql.types import MapType, StringType

from viewlens.functions import json_values
from viewlens.functions.content import (
    ANONYMOUS_CONTRACT_ID,
    content_type,
    normalized_content_type,
)
from viewlens.functions.times import SECONDS_PER_DAY
from viewlens.operators.viewing import (
    seconds_watched,
    unnest_source,
    filter_valid_contracts,
)
from viewlens.schemas import build_struct
from viewlens.storage.workspace import materialize


def record_outcomes(log: DataFrame) -> DataFrame:
    """Count records and anomalous durations per day and validation outcome."""
    records = unnest_source(log.withColumn("has_source", col("_source").isNotNull()))
    outcome = (
        when(~col("has_source"), "no_source")
        .when(col("Contract").isNull(), "null_contract")
        .when(col("Contract") == ANONYMOUS_CONTRACT_ID, "zero_contract")
        .when(content_type(col("AppName")).isNull(), "unknown_app")
        .otherwise("kept")
    )
    duration = col("TotalDuration")
    return records.groupBy("Date", outcome.alias("outcome")).agg(
        count("*").alias("row_count"),
        count_distinct("_id").alias("distinct_ids"),
        seconds_watched().alias("seconds"),
        count_if(duration.isNull()).alias("null_durations"),
        count_if(duration < 0).alias("negative_durations"),
        count_if(duration > SECONDS_PER_DAY).alias("overlong_durations"),
    )


def unknown_apps(log: DataFrame) -> DataFrame:
    """Aggregate viewing for each unmapped app code and suggest a content type where possible."""
    app_name = col("AppName")
    return (
        filter_valid_contracts(unnest_source(log))
        .filter(content_type(app_name).isNull())
        .groupBy("AppName")
        .agg(
            count("*").alias("row_count"),
            count_distinct("Contract").alias("contracts"),
            seconds_watched().alias("seconds"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
        .withColumn("suggested_type", normalized_content_type(app_name))
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count ``_source`` fields per file and JSON type, flagging the first file each appears in.

    Files have few distinct JSON layouts, so lines are grouped by layout and only the layouts are
    parsed.
    """
    layouts = lines.groupBy(
        "file_name", json_values.layout(col("line")).alias("layout")
    ).count()
    source_key = json_values.marked("_source")
    schema = build_struct(**{source_key: MapType(StringType(), StringType())})
    record = json_values.strict_object(json_values.mark_strings(col("layout")), schema)
    # Append a null sentinel to each layout to get per-file line totals in the same pass.
    entries = array_append(json_values.field_types(col("payload")), None)
    counts = materialize(
        layouts.withColumn("payload", explode(array(record[source_key])))
        .filter(col("payload").isNotNull())
        .select("file_name", "count", inline(entries))
        .groupBy("file_name", "field", "json_type")
        .agg(F.sum("count").alias("line_count"))
    )
    file_totals = counts.filter(col("field").isNull()).select(
        "file_name", col("line_count").alias("file_lines")
    )
    first_file = F.min("file_name").over(Window.partitionBy("field", "json_type"))
    return (
        counts.filter(col("field").isNotNull())
        .join(file_totals, "file_name")
        .select(
            *counts.columns,
            (col("line_count") / col("file_lines")).alias("share"),
            (col("file_name") == first_file).alias("first_seen"),
        )
    )
