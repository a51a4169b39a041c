"""Input tables and their declared schemas. Each is stored as `<name>.parquet` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A named input table with an explicit schema rather than an inferred one."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, raising ValueError if its column names or types differ from the declared schema."""
        stored_df = spark.read.option("mergeSchema", True).parquet(self.path(data_dir))
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        mismatches = sorted(set(expected_types.items()) ^ set(stored_df.dtypes))
        if mismatches:
            raise ValueError(
                f"{self.name} differs from its declared schema in {mismatches}"
            )
        return stored_df.select(*expected_types)


# One row per delivery of a log record. Rows with the same topic, partition and offset are duplicates.
MESSAGES = Table(
    "messages",
    "topic string, partition_id bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "record_time timestamp, timestamp_type int, arrival_time timestamp",
)
# The store's write log. Rows with the same write_id are duplicates.
CELL_WRITES = Table(
    "cell_writes",
    "write_id bigint, row_key string, column_family string, qualifier binary, cell_value binary, written_at timestamp",
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "commit_id bigint, group_name string, topic string, partition_id bigint, next_offset bigint, "
    "committed_at timestamp",
)
SCAN_REQUESTS = Table(
    "scan_requests",
    "request_id bigint, word string, start_row string, stop_row string, row_limit int",
)
TOPICS = Table("topics", "topic string, cleanup_policy string, retention_ms bigint")
CONSUMER_GROUPS = Table(
    "consumer_groups", "group_name string, topic_list string, security_protocol string"
)
WATCH_RULES = Table(
    "watch_rules", "rule_id bigint, word string, topic string, min_count bigint"
)
STOP_WORDS = Table("stop_words", "word string")
DOCUMENTS = Table("documents", "doc_id bigint, text string")

ALL_TABLES = (
    MESSAGES,
    CELL_WRITES,
    OFFSET_COMMITS,
    SCAN_REQUESTS,
    TOPICS,
    CONSUMER_GROUPS,
    WATCH_RULES,
    STOP_WORDS,
    DOCUMENTS,
)

PARTITION_KEY = ("topic", "partition_id")
RECORD_KEY = (*PARTITION_KEY, "msg_offset")
CELL_KEY = ("row_key", "column_family", "qualifier")
