"""Write-once output folders that make jobs restartable.

Each result is written to a hidden staging folder and committed with an atomic rename.
A rerun reuses committed results and computes only the missing ones. Nothing is overwritten, and
only `VersionedTableWriter` deletes data, limited to expired table versions that it wrote itself.
Like Spark's streaming checkpoints, this requires a single writer and a file system with atomic
renames.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.hashing import rows_checksum
from starsift.plans.concurrency import run_concurrently
from starsift.plans.sessions import UNSORTED_WRITES, rebind_to_session, clone_session
from starsift.sources import files

_SCHEMA_FILE = "_schema.json"


class Saveable(Protocol):
    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self: ...


Model = TypeVar("Model", bound=Saveable)


@dataclass(frozen=True)
class OutputFolder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the committed results."""
        entries = files.list_names(self.spark, self.path)
        return [name for name in entries if not name.startswith(("_", "."))]

    def newest(self) -> str:
        if not self.names():
            raise FileNotFoundError(f"{self.path} holds no result yet")
        return self.names()[-1]

    def name_for(self, *inputs: object) -> str:
        """Return the latest version name if its fingerprint matches `inputs`, else the next one."""
        names = self.names()
        digest = compute_fingerprint(*inputs)
        return (
            names[-1]
            if names and names[-1].endswith(digest)
            else f"{len(names):06d}-{digest}"
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Run `write_fn` on a staging folder and rename it to `name`, unless `name` exists."""
        target_path = f"{self.path}/{name}"
        if not self.has(name):
            staging_path = f"{self.path}/_staging-{uuid.uuid4().hex}"
            write_fn(staging_path)
            files.rename(self.spark, staging_path, target_path)
        return target_path

    def table(
        self,
        name: str,
        source: DataFrame | Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Return the Parquet table `name`, writing it first if it is missing.

        Pass a callable as `source` if building the DataFrame triggers jobs that a rerun should skip.
        """

        def write_table(path: str) -> None:
            df = source if isinstance(source, DataFrame) else source()
            if df.isLocal():
                df = df.coalesce(1)
            if partition_by:
                df = rebind_to_session(
                    clone_session(df.sparkSession, UNSORTED_WRITES), df
                )
            df.write.parquet(
                path, partitionBy=list(partition_by), compression=compression
            )
            files.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())

        self.publish(name, write_table)
        return self.read(name)

    def long_table(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Call `table` with zstd compression, for large tables with one or more rows per rating."""
        return self.table(name, build_df, partition_by, "zstd")

    def tables(self, **named: DataFrame | Callable[[], DataFrame]) -> list[DataFrame]:
        """Call `table` concurrently for several independent tables."""
        return run_concurrently(
            self.spark, *(partial(self.table, *item) for item in named.items())
        )

    def read(self, *names: str) -> DataFrame:
        """Read one table, or the union of several with the same schema."""
        if not names:
            raise FileNotFoundError(f"{self.path} holds no table yet")
        paths = [f"{self.path}/{name}" for name in names]
        schema = json.loads(files.read_text(self.spark, f"{paths[0]}/{_SCHEMA_FILE}"))
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Write `df` as the next numbered part. Empty input is skipped, except for the first part."""
        n_parts = len(self.names())
        if n_parts == 0 or not df.isEmpty():
            self.table(f"part-{n_parts:06d}", df)

    def read_all(self) -> DataFrame:
        return self.read(*self.names())

    def model(
        self, name: str, model_cls: type[Model], fit_fn: Callable[[], Model]
    ) -> Model:
        """Load the model `name`, fitting and saving it first if it is missing."""
        return model_cls.load(
            self.spark, self.publish(name, lambda path: fit_fn().save(path))
        )

    def claim(self, job_name: str, **settings) -> None:
        """Record a job's settings and input checksums, and raise if they differ on resume."""
        settings_json = json.dumps(settings, default=_describe_for_fingerprint)
        settings_dir = self.publish(
            f"_settings-{job_name}",
            lambda path: files.write_text(
                self.spark, f"{path}/settings.json", settings_json
            ),
        )
        saved_settings = json.loads(
            files.read_text(self.spark, f"{settings_dir}/settings.json")
        )
        mismatches = [
            f"{name} = {saved_settings.get(name)}, not {value}"
            for name, value in json.loads(settings_json).items()
            if saved_settings.get(name) != value
        ]
        if mismatches:
            raise ValueError(
                f"'{self.path}' was started with {' and '.join(mismatches)}; use a new output folder"
            )


class VersionedTableWriter:
    """Writes successive versions of a table, retaining the latest `keep` that it wrote.

    Pre-existing versions, such as those from an earlier run, are never deleted.
    """

    def __init__(self, folder: OutputFolder, keep: int) -> None:
        if keep < 2:
            raise ValueError(
                "keep at least 2 versions: a replayed update starts from the older"
            )
        self.folder = folder
        self.keep = keep
        self._written: deque[str] = deque()

    def add(self, name: str, df: DataFrame) -> None:
        if self.folder.has(name):
            return
        self.folder.table(name, df)
        self._written.append((self.folder / name).path)
        if len(self._written) > self.keep:
            files.remove_folder(self.folder.spark, self._written.popleft())


def compute_fingerprint(*inputs: object) -> str:
    """Return a short digest of the given settings and tables, for change detection."""
    return hashlib.sha256(
        json.dumps(inputs, default=_describe_for_fingerprint).encode()
    ).hexdigest()[:16]


def _describe_for_fingerprint(value: object) -> object:
    """Serialize a dataclass as a dict, or a DataFrame as a checksum of its schema and rows.

    The checksum is independent of row order and requires one scan.
    """
    if not isinstance(value, DataFrame):
        return asdict(value)
    renamed_df = value.toDF(*(f"c{i}" for i in range(len(value.columns))))
    checksum = rows_checksum(renamed_df.columns, value.schema.simpleString())
    return renamed_df.agg(checksum).first()[0]
