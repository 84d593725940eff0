"""Message topics as Spark sources and sinks.

Two transports carry the same columns. A Kafka cluster is read with Spark's
Kafka source and written with its Kafka sink. Offline, a folder of Parquet
files stands in for the topic: readers see the topic-source columns (missing
ones, such as positions of messages published offline, read as NULL) and
publishers append ``topic, value`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.messages import filter_topic, topic_list
from ridelake.schema import MESSAGE_SCHEMA

SOURCE_COLUMNS = ("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


@dataclass(frozen=True)
class TopicSource:
    """Where topic records are read from.

    ``options`` are passed to the reader unchanged: for Kafka, for example
    ``minPartitions``, ``maxOffsetsPerTrigger`` or any ``kafka.*`` setting; for
    a folder, ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """

    bootstrap_servers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "TopicSource":
        return TopicSource(bootstrap_servers=bootstrap_servers, options=dict(options))

    @staticmethod
    def parquet_folder(folder: str, file_glob: str | None = None, **options: str) -> "TopicSource":
        return TopicSource(folder=folder, file_glob=file_glob, options=dict(options))

    def reader_options(self, topics: Iterable[str], streaming: bool) -> dict[str, str]:
        """Options for the reader: subscription, earliest start and the passed options."""
        opts: dict[str, str] = {}
        if self.bootstrap_servers is not None:
            opts["kafka.bootstrap.servers"] = self.bootstrap_servers
            opts["subscribe"] = ",".join(topics)
            opts["startingOffsets"] = "earliest"
            if not streaming:
                opts["endingOffsets"] = "latest"
        elif self.file_glob:
            opts["pathGlobFilter"] = self.file_glob
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def _load(self, reader, topics: list[str], streaming: bool) -> DataFrame:
        opts = self.reader_options(topics, streaming)
        if self.bootstrap_servers is not None:
            df = reader.format("kafka").options(**opts).load()
        elif self.folder is not None:
            df = reader.schema(MESSAGE_SCHEMA).options(**opts).parquet(self.folder)
        else:
            raise ValueError("a topic source needs bootstrap_servers or folder")
        # The subscription and the filter come from the same list of topics.
        return filter_topic(df.select(*SOURCE_COLUMNS), topics)

    def stream(self, spark: SparkSession, topics: str | Iterable[str] | None = None) -> DataFrame:
        """Records of ``topics`` as a streaming DataFrame, from the earliest record."""
        if self.folder is not None:
            # A stream over a missing folder would wait in silence; a batch read of it fails.
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)
        return self._load(spark.readStream, topic_list(topics), streaming=True)

    def batch(self, spark: SparkSession, topics: str | Iterable[str] | None = None) -> DataFrame:
        """All records of ``topics`` currently available, as a batch DataFrame."""
        return self._load(spark.read, topic_list(topics), streaming=False)


@dataclass(frozen=True)
class TopicSink:
    """Where messages are published: a Kafka cluster or an appendable Parquet folder."""

    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "TopicSink":
        return TopicSink(bootstrap_servers=bootstrap_servers, options=dict(options))

    @staticmethod
    def parquet_folder(folder: str) -> "TopicSink":
        return TopicSink(folder=folder)

    def publish(self, messages: DataFrame) -> None:
        """Append ``topic, value`` rows as messages without a key.

        Nothing paces the writes; Spark writes every partition in parallel.
        """
        rows = messages.select(F.col("topic").cast("string"), F.col("value").cast("binary"))
        if self.bootstrap_servers is not None:
            (
                rows.write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .options(**self.options)
                .save()
            )
        elif self.folder is not None:
            rows.write.mode("append").parquet(self.folder)
        else:
            raise ValueError("a topic sink needs bootstrap_servers or folder")

    def read_back(self, spark: SparkSession) -> DataFrame:
        """The published ``topic, value`` rows of an offline folder."""
        if self.folder is None:
            raise ValueError("only an offline folder can be read back as a table")
        return spark.read.schema("topic string, value binary").parquet(self.folder)
