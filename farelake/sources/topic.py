"""The trip topic: Avro messages keyed by pickup time, on a Kafka broker or in a folder."""

from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, now, pmod

from farelake.functions import avro
from farelake.operators.ordered import add_row_index
from farelake.schemas import MESSAGE, TRIP, TRIP_KEY
from farelake.storage.append_table import AppendTable
from farelake.storage.folders import Folder
from farelake.storage.workspace import scratch_folder

TRIP_TOPIC = "yellow_taxi"
MESSAGES_PER_BATCH = 960_000
MESSAGES_PER_FILE = 60_000


class Topic(Protocol):
    """A named message log. Its read methods return the columns of ``schemas.MESSAGE``."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value``; equal keys go to the same partition."""

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def read_stream(self, max_messages: int = MESSAGES_PER_BATCH) -> DataFrame:
        """Stream messages from the earliest offset, without failing on data loss."""


class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``client_options`` are Kafka client properties, such as ``security.protocol`` or ``batch.size``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = TRIP_TOPIC,
        client_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        client_config = {"bootstrap.servers": servers, **(client_options or {})}
        self._client = {
            f"kafka.{key}": str(value) for key, value in client_config.items()
        }

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {**self._client, "topic": self.name}

    def reader_options(self, max_messages: int | None = None) -> dict[str, str]:
        """Return the connector options for reading, with an optional per-batch message limit."""
        options = {
            **self._client,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if max_messages:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return options

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**self.writer_options()).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def read_stream(self, max_messages: int = MESSAGES_PER_BATCH) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(max_messages))
            .load()
        )


class FolderTopic:
    """A file-backed substitute for a Kafka topic. Several topics may share the same folder.

    Producers and consumers must use the same ``messages_per_file``.
    """

    def __init__(
        self,
        folder: Folder,
        name: str = TRIP_TOPIC,
        partitions: int = 32,
        messages_per_file: int = MESSAGES_PER_FILE,
    ):
        self.log = AppendTable(folder, MESSAGE)
        self.name = name
        self.partitions = partitions
        self.messages_per_file = messages_per_file

    def publish(self, messages: DataFrame) -> None:
        """Append messages after each partition's last offset. Only one producer may run at a time."""
        partition = pmod(F.hash("msg_key"), lit(self.partitions)).alias("msg_partition")
        with_partition = messages.select("msg_key", "msg_value", partition)
        offset = get(lit(self._next_offsets()), "msg_partition") + col("position")
        with scratch_folder(self.log.spark) as scratch:
            indexed = add_row_index(with_partition, ["msg_partition"], scratch=scratch)
            records = indexed.withColumns(
                {"msg_offset": offset, "topic": lit(self.name), "msg_time": now()}
            )
            self.load(records.select(MESSAGE.names))

    def load(self, messages: DataFrame) -> None:
        """Append exported messages, preserving their topics, partitions and offsets."""
        self.log.append(messages, "producer", rows_per_file=self.messages_per_file)

    def read(self) -> DataFrame:
        return filter_by_topic(self.log.read(), self.name)

    def read_stream(self, max_messages: int = MESSAGES_PER_BATCH) -> DataFrame:
        """Stream messages. Batches contain whole files, so ``max_messages`` must be at least ``messages_per_file``."""
        if max_messages < self.messages_per_file:
            raise ValueError(
                f"batches of {max_messages} messages need a log with no more than that per file"
            )
        return filter_by_topic(
            self.log.read_stream(max_files=max_messages // self.messages_per_file),
            self.name,
        )

    def _next_offsets(self) -> list[int]:
        messages = self.read().filter(
            col("msg_partition").between(0, self.partitions - 1)
        )
        last_offsets = dict(
            messages.groupBy("msg_partition").max("msg_offset").collect()
        )
        return [
            last_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``schemas.MESSAGE``."""
    return records.select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    ).toDF(*MESSAGE.names)


def filter_by_topic(messages: DataFrame, name: str = TRIP_TOPIC) -> DataFrame:
    """Return the messages that belong to the topic ``name``."""
    return messages.filter(col("topic") == name)


def encode_trips(trips: DataFrame) -> DataFrame:
    """Encode trips as Avro ``msg_key`` and ``msg_value``. Evaluation fails if a value does not round-trip."""
    return trips.select(
        avro.encode(TRIP_KEY).alias("msg_key"),
        avro.encode(TRIP, verify=True).alias("msg_value"),
    )


def publish_trips(trips: DataFrame, topic: Topic) -> int:
    """Publish one verified message per trip and return the message count."""
    observation = Observation()
    topic.publish(encode_trips(trips).observe(observation, count("*").alias("trips")))
    return observation.get.get("trips", 0)


def decode_trips(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode each message into a trip, keeping ``passthrough_cols``. Undecodable values yield all nulls."""
    return messages.select(
        *passthrough_cols, avro.decode(TRIP, "msg_value").alias("trip")
    ).select(*passthrough_cols, "trip.*")
