"""Schemas, keys and naming conventions for the three record kinds that make up a post."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEFAULT_ACCOUNT = "acct01"

# Name of the post key column in every cleaned table.
KEY = "ind"


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class RecordKind:
    """One of a post's three record kinds. ``schema`` is the read schema for its topic files."""

    name: str
    key: str
    schema: StructType
    time_field: str | None = None

    @property
    def stream_schema(self) -> StructType:
        """The schema with all non-key fields as strings, which preserves non-numeric values in numeric fields."""
        return struct_of(
            **{
                f.name: f.dataType if f.name == self.key else StringType()
                for f in self.schema
            }
        )

    @property
    def database_schema(self) -> StructType:
        """The schema with the time field as a timestamp. Topics and streams carry it as a string."""
        return struct_of(
            **{
                f.name: TimestampType() if f.name == self.time_field else f.dataType
                for f in self.schema
            }
        )

    def topic(self, account: str) -> str:
        return f"{account}.{self.name}"

    def stream_name(self, account: str) -> str:
        return f"streaming-{account}-{self.name}"

    def table_name(self, account: str) -> str:
        return f"{account}_{self.name}_table"


PIN = RecordKind(
    name="pin",
    key="index",
    schema=struct_of(
        index=LongType(),
        unique_id=StringType(),
        title=StringType(),
        description=StringType(),
        follower_count=StringType(),
        poster_name=StringType(),
        tag_list=StringType(),
        is_image_or_video=StringType(),
        image_src=StringType(),
        save_location=StringType(),
        category=StringType(),
        downloaded=LongType(),
    ),
)

GEO = RecordKind(
    name="geo",
    key="ind",
    schema=struct_of(
        ind=LongType(),
        country=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        timestamp=StringType(),
    ),
    time_field="timestamp",
)

USER = RecordKind(
    name="user",
    key="ind",
    schema=struct_of(
        ind=LongType(),
        first_name=StringType(),
        last_name=StringType(),
        age=LongType(),
        date_joined=StringType(),
    ),
    time_field="date_joined",
)

KINDS = (PIN, GEO, USER)

# One line of a topic file, with the file's location and landing time.
LINE_SCHEMA = struct_of(
    line_id=LongType(),
    topic=StringType(),
    partition_no=IntegerType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    line=StringType(),
)

# One stream record. The data payload is UTF-8 encoded JSON.
STREAM_RECORD_SCHEMA = struct_of(
    sequence_number=LongType(), arrived_at=TimestampType(), data=BinaryType()
)

# Event schemas: one delivery of a click on a post's image, and one profile follow.
CLICK_SCHEMA = struct_of(
    click_id=LongType(),
    viewer_name=StringType(),
    ind=LongType(),
    clicked_at=TimestampType(),
)
FOLLOW_SCHEMA = struct_of(
    follow_id=LongType(),
    follower_name=StringType(),
    poster_name=StringType(),
    followed_at=TimestampType(),
)


class PostTables(NamedTuple):
    """One DataFrame per record kind, raw or cleaned."""

    pin: DataFrame
    geo: DataFrame
    user: DataFrame

    @classmethod
    def build(cls, df_factory: Callable[[RecordKind], DataFrame]) -> PostTables:
        return cls(*map(df_factory, KINDS))

    def of(self, kind: RecordKind) -> DataFrame:
        return getattr(self, kind.name)

    def items(self) -> list[tuple[RecordKind, DataFrame]]:
        return list(zip(KINDS, self))


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""
