"""JDBC access to staging tables in an external database."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quotemart.storage.scratch import is_local_mode

JDBC_CONF_PREFIX = "spark.quotemart.jdbc."
INSERT_BATCH_ROWS = 500

_EMBEDDED_URL = "jdbc:derby:memory:quotemart;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``options``, such as ``user`` and ``password``, are passed to Spark."""

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession, or_embedded: bool = False) -> Database:
        """The database in the session's ``spark.quotemart.jdbc.url``, ``.user`` and so on.

        For a trial run in local mode, ``or_embedded`` falls back on an in-memory database inside
        Spark's own process. Executors elsewhere could not reach that.
        """
        options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        if or_embedded and is_local_mode(spark):
            return cls(_EMBEDDED_URL)
        raise RuntimeError(
            f"set {JDBC_CONF_PREFIX}url to a database that every executor can reach"
        )

    def replace_table(self, table_name: str, df: DataFrame) -> None:
        """Truncate or create a table, then insert ``df`` in batches over parallel connections.

        Truncating preserves the table's column types, indexes and grants. Spark drops and recreates
        the table instead if the JDBC dialect cannot truncate safely.
        """
        write_options = {
            "truncate": "true",
            "batchsize": str(INSERT_BATCH_ROWS),
            "numPartitions": str(self.max_connections),
        }
        renamed_df = df.toDF(*(column.upper() for column in df.columns))
        renamed_df.write.jdbc(
            self.url, table_name, "overwrite", write_options | self.options
        )

    def read_table(self, spark: SparkSession, table_name: str) -> DataFrame:
        df = spark.read.jdbc(self.url, table_name, properties=self.options)
        return df.toDF(*(column.lower() for column in df.columns))

    def count_rows(self, spark: SparkSession, table_name: str) -> int:
        """Return a table's row count, pushing the count down to the database."""
        count_df = self.read_table(
            spark, f"(SELECT COUNT(*) AS n FROM {table_name}) counted"
        )
        return int(count_df.first()[0])
