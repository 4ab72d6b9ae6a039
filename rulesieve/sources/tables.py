"""Schemas of all input tables, and readers that enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rulesieve.storage import qualify_path

Columns = Mapping[str, str]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


PARTITION_COLUMNS = ("the_date", "file_no")

# These column names are a contract with upstream producers, rule authors and downstream consumers.
MESSAGE_COLUMNS = _string_columns(
    "row_key",
    "mobile_id",
    "event_time",
    "app_name",
    "suspected_app_name",
    "msg",
    "main_call_no",
    "abnormal_label",
    "hashcode",
    *PARTITION_COLUMNS,
)
RESULT_COLUMNS = _string_columns(
    "mobile_id", "time_slot", "date_slot", "rule_hit", *PARTITION_COLUMNS
)
PATTERN_COLUMNS = {
    "forward_1": "level_1_forward_rule_content",
    "forward_2": "level_2_forward_rule_content",
    "forward_3": "level_3_forward_rule_content",
    "backward": "level_1_backward_rule_content",
}
RULE_COLUMNS = {
    "id": "bigint",
    **_string_columns("rule_id", *PATTERN_COLUMNS.values()),
    **_string_columns(
        "class_label_ch", "class_label_en", "domain_label_ch", "domain_label_en"
    ),
    "rule_level": "int",
    "upper_id": "string",
    "is_active": "int",
    **_string_columns("ext_info", "create_time", "update_time"),
}
COHORT_COLUMNS = _string_columns("mobile_id", "back_date", "pt")
LOG_COLUMNS = {
    "log_id": "bigint",
    **_string_columns(*PARTITION_COLUMNS, "stage"),
    "logged_at": "timestamp",
}

TABLE_COLUMNS: dict[str, Columns] = {
    "sms_messages": MESSAGE_COLUMNS,
    "customer_messages": MESSAGE_COLUMNS,
    "label_rules": RULE_COLUMNS,
    "next_rules": RULE_COLUMNS,
    "draft_rule_lines": {"line_no": "bigint", "raw_line": "string"},
    "label_codes": _string_columns("label_name", "label_code"),
    "master_hits": RESULT_COLUMNS,
    "customer_hits": RESULT_COLUMNS,
    "cohort_members": COHORT_COLUMNS,
    "message_reviews": {
        "review_id": "bigint",
        **_string_columns("row_key", "true_labels"),
    },
    "batch_log": LOG_COLUMNS,
}


def to_ddl_schema(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns, source_name: str) -> DataFrame:
    """Select and cast the declared columns, in order. A missing column raises an error instead of being null-filled."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, **extra_columns: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder, partitioned or not.

    ``extra_columns`` gives the names and types of columns to read in addition to the declared schema.
    """
    path = table_path(data_dir, name)
    return conform_to_schema(
        _read_parquet(spark, path), {**TABLE_COLUMNS[name], **extra_columns}, path
    )


def register_table(
    spark: SparkSession, data_dir: str, name: str, catalog_table: str
) -> str:
    """Register a table's files as an external table in the catalog and return the registered name."""
    path = qualify_path(spark, table_path(data_dir, name))
    spark.catalog.createTable(
        catalog_table, path, "parquet", _read_parquet(spark, path).schema
    )
    return catalog_table


def read_catalog_table(spark: SparkSession, name: str, columns: Columns) -> DataFrame:
    """Read a table or view from the session catalog and conform it to the declared schema."""
    return conform_to_schema(spark.table(name), columns, name)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    types = dict(df.dtypes)
    # Spark infers partition column types from folder names, which would zero-pad a value like "2021-11-6".
    overrides = {
        column: "string"
        for column in (*PARTITION_COLUMNS, "pt")
        if types.get(column, "string") != "string"
    }
    return (
        spark.read.schema(to_ddl_schema(types | overrides)).parquet(path)
        if overrides
        else df
    )
