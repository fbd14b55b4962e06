"""Fixed schemas of the input tables.

Every source declares its schema instead of inferring it, so streaming reads
work and a drifting file fails fast instead of changing a job's meaning.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Spark's Kafka source schema, also used for topic exports on files.
TOPIC_RECORDS = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

TASK_NODES = _schema(
    ("path", StringType()),
    ("payload", StringType()),
    ("version", IntegerType()),
    ("mtime", TimestampType()),
    ("ephemeral_owner", LongType()),
)

TASK_LOCKS = _schema(
    ("path", StringType()),
    ("owner", StringType()),
    ("session_id", LongType()),
    ("acquired_at", TimestampType()),
)

TASK_COMPLETIONS = _schema(
    ("path", StringType()),
    ("worker", StringType()),
    ("finished_at", TimestampType()),
)

BINLOG_EVENTS = _schema(
    ("seq", LongType()),
    ("log_file", StringType()),
    ("log_pos", LongType()),
    ("server_id", IntegerType()),
    ("xid", LongType()),
    ("ts", TimestampType()),
    ("db", StringType()),
    ("tbl", StringType()),
    ("op", StringType()),
    ("row_id", LongType()),
    ("row_after", StringType()),
    ("statement", StringType()),
)

QUERY_LOG = _schema(
    ("query_id", LongType()),
    ("ts", TimestampType()),
    ("user_host", StringType()),
    ("query_time_us", LongType()),
    ("lock_time_us", LongType()),
    ("rows_sent", LongType()),
    ("rows_examined", LongType()),
    ("used_index", BooleanType()),
    ("db", StringType()),
    ("sql_text", StringType()),
)

ACCOUNT_SNAPSHOT = _schema(
    ("id", LongType()),
    ("email", StringType()),
    ("username", StringType()),
    ("phone", StringType()),
    ("nickname", StringType()),
    ("country", StringType()),
    ("bio", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

SCHEMA_COLUMNS = _schema(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("ordinal", IntegerType()),
    ("data_type", StringType()),
    ("char_length", IntegerType()),
    ("is_nullable", BooleanType()),
    ("index_name", StringType()),
    ("index_order", IntegerType()),
)

AUDIT_RULES = _schema(
    ("rule", StringType()),
    ("pattern", StringType()),
    ("severity", StringType()),
)

# Columns of table accounts carried by change-log row images, in table order.
ACCOUNT_COLUMNS = ("email", "username", "phone", "nickname", "country", "bio", "status")

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "response_records": TOPIC_RECORDS,
    "task_nodes": TASK_NODES,
    "task_locks": TASK_LOCKS,
    "task_completions": TASK_COMPLETIONS,
    "binlog_events": BINLOG_EVENTS,
    "query_log": QUERY_LOG,
    "account_snapshot": ACCOUNT_SNAPSHOT,
    "schema_columns": SCHEMA_COLUMNS,
    "audit_rules": AUDIT_RULES,
}
