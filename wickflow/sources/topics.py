"""Message topics backed by Kafka or a folder. Both use the ``schemas.ENVELOPE`` schema.

A location is ``kafka://host:port[,host:port]`` or a path. The backend assigns each message its
``message_id``, so producers need not coordinate their own IDs, which are preserved as ``source_id``.

Session settings ``spark.wickflow.kafka.<name>`` are passed to the Kafka clients as ``<name>``.
"""

from collections.abc import Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickflow import schemas
from wickflow.operators.messages import TopicNames
from wickflow.operators.series import SUM, Series
from wickflow.operators.skew import KeyProfile
from wickflow.schemas import ENVELOPE, LINEAGE_FIELDS
from wickflow.session import get_settings_by_prefix
from wickflow.sources.files import CLAIMS_DIR, Folder
from wickflow.sources.inputs import stream_files

KAFKA_SCHEME = "kafka://"
KAFKA_CONFIG_PREFIX = "spark.wickflow.kafka."

_PRODUCER_DEFAULTS = {
    "acks": "all",
    "retries": "5",
    "compression.type": "gzip",
    "linger.ms": "10",
}
_PUBLISH_ORDER_COLUMNS = ("source_id", "item_index")
_IDS_PER_CLAIM = 2**32
_MAX_KAFKA_PARTITIONS = 2**16


class Topics(Protocol):
    """A set of topics that jobs publish and subscribe to."""

    # Columns that sort messages in arrival order.
    arrival_order: Sequence[str]

    def prepare(self) -> None:
        """Initialize the topics so that subscribers can start before anything is published."""

    def subscribe(
        self, topic_names: Collection[str], batch_limit: int | None = None
    ) -> DataFrame:
        """Stream topics from the beginning, with up to ``batch_limit`` files or offsets per micro-batch."""

    def subscribe_raw(
        self, topic_names: TopicNames, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the raw topics. A folder is read unfiltered, so clean topics need a separate folder."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of new messages, ordered by ``source_id`` and ``item_index``."""

    def forward(self, messages: DataFrame, label: str) -> None:
        """Forward messages from other topics in their original order. The folder backend preserves their IDs."""


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open the Kafka or folder-backed topics at ``location``."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, location)


class FolderTopics:
    """Topics stored as Parquet files. Publishing a batch is atomic and idempotent."""

    arrival_order = ("message_id",)

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._next_claim: int | None = None

    def prepare(self) -> None:
        (self._folder / CLAIMS_DIR).make()

    def subscribe(
        self, topic_names: Collection[str] | None, batch_limit: int | None = None
    ) -> DataFrame:
        return self._only(
            stream_files(self._folder.spark, self._folder.path, ENVELOPE, batch_limit),
            topic_names,
        )

    def subscribe_raw(
        self, topic_names: TopicNames, batch_limit: int | None = None
    ) -> DataFrame:
        return self.subscribe(None, batch_limit)

    def read(self, topic_names: Collection[str] | None = None) -> DataFrame:
        """Read all messages published so far, optionally filtered by topic."""
        return self._only(
            self._folder.spark.read.schema(ENVELOPE).parquet(self._folder.path),
            topic_names,
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        count, (order_col, *tiebreakers) = messages.count(), _PUBLISH_ORDER_COLUMNS
        profile = KeyProfile.measure(messages, [], order_col, row_count=count)
        series = Series.of(
            messages, [], order_col, ties=[*tiebreakers, "topic"], profile=profile
        )
        numbered_df = series.running(message_id=(SUM, F.lit(1))).frame()
        self.forward(
            numbered_df.withColumn(
                "message_id", F.col("message_id") + self._claim_ids(count)
            ),
            label,
        )

    def forward(self, messages: DataFrame, label: str) -> None:
        self._folder.append_batch(messages.select(*ENVELOPE.names), label)

    def _claim_ids(self, count: int) -> int:
        """Reserve ``count`` IDs after the returned base ID. Each range has a marker file only one publisher can create."""
        claims_dir = self._folder / CLAIMS_DIR
        if self._next_claim is None:
            self._next_claim = (
                max(
                    (
                        int(name.removeprefix("range-"))
                        for name in claims_dir.names("range-")
                    ),
                    default=0,
                )
                + 1
            )
        first_claim = self._next_claim
        while self._next_claim - first_claim <= count // _IDS_PER_CLAIM:
            if not (claims_dir / f"range-{self._next_claim}").touch():
                first_claim = self._next_claim + 1
            self._next_claim += 1
        return first_claim * _IDS_PER_CLAIM

    @staticmethod
    def _only(messages: DataFrame, topic_names: Collection[str] | None) -> DataFrame:
        filtered_df = (
            messages
            if topic_names is None
            else messages.where(F.col("topic").isin(*topic_names))
        )
        return filtered_df.select(*ENVELOPE.names)


class KafkaTopics:
    """Kafka topics accessed through Spark's connector. Delivery is at-least-once: a retried batch appears as resent bars."""

    # Offsets only order messages within a partition, and a key may appear in multiple partitions.
    arrival_order = ("broker_time", "message_id")

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self._spark = spark
        self._client = {
            "bootstrap.servers": bootstrap_servers,
            **get_settings_by_prefix(spark, KAFKA_CONFIG_PREFIX),
        }

    def prepare(self) -> None:
        """Do nothing; Kafka topics are created by the cluster administrator."""

    def subscribe(
        self, topic_names: Collection[str], batch_limit: int | None = None
    ) -> DataFrame:
        topic_names = sorted(set(topic_names))
        options = dict(
            subscribe=",".join(topic_names),
            startingOffsets="earliest",
            failOnDataLoss=False,
            includeHeaders=True,
        )
        if batch_limit:
            options["maxOffsetsPerTrigger"] = batch_limit
        records = self._spark.readStream.format("kafka").load(
            **options, **_build_client_options(self._client)
        )
        return from_kafka_records(records, topic_names)

    def subscribe_raw(
        self, topic_names: TopicNames, batch_limit: int | None = None
    ) -> DataFrame:
        return self.subscribe(topic_names.raw.values(), batch_limit)

    def publish(self, messages: DataFrame, label: str) -> None:
        self._send(to_kafka_records(messages, _PUBLISH_ORDER_COLUMNS))

    def forward(self, messages: DataFrame, label: str) -> None:
        self._send(to_kafka_records(messages, self.arrival_order))

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").save(
            **_build_client_options(_PRODUCER_DEFAULTS | self._client)
        )


def _build_client_options(settings: dict[str, str]) -> dict[str, str]:
    return {f"kafka.{name}": value for name, value in settings.items()}


def to_kafka_records(messages: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Convert message envelopes to the schema of Spark's Kafka sink.

    Kafka orders messages only by offset, so each key is sent in order by a single task. This loses
    no useful parallelism, because the broker appends all messages for a key to one partition.
    """
    header = F.struct(
        F.lit("source").alias("key"),
        F.to_json(F.struct(*LINEAGE_FIELDS)).cast("binary").alias("value"),
    )
    sorted_df = messages.repartition("topic", "message_key").sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.select("topic", "message_key", "payload", F.array(header)).toDF(
        "topic", "key", "value", "headers"
    )


def from_kafka_records(records: DataFrame, topic_names: Sequence[str]) -> DataFrame:
    """Convert Kafka source records to envelopes, with an ID unique per offset, partition and topic in ``topic_names``."""
    position = F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")
    lineage_json = F.get(
        F.filter("headers", lambda header: header["key"] == "source"), 0
    )["value"].cast("string")
    return records.select(
        (
            position * len(topic_names)
            + F.array_position(F.lit(list(topic_names)), F.col("topic"))
        ).alias("message_id"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        "topic",
        F.inline_outer(
            F.array(F.from_json(lineage_json, schemas.struct(**LINEAGE_FIELDS)))
        ),
    )
