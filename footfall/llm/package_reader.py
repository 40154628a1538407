"""Read WARC records from ZIP packages (WACZ) using byte-range reads, without extraction.

Reading has three steps, and callers may filter between them: list the members from each ZIP
directory, read the record locations from the index members, and fetch the records. Records are
range-partitioned by location, so a large package is read by many tasks. Tasks open files through
``pyarrow.fs``, which supports local and shared disks, HDFS and the common object stores.
"""

import gzip
import json
from collections.abc import Iterator
from contextlib import closing
from string import punctuation
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct

from footfall.llm.tasks import map_partitions
from footfall.llm.warc import REVISIT_MIME, Record, parse_record, compute_payload_digest
from footfall.llm.zip_directory import STORED, Member, iter_members, open_member
from footfall.operators.frames import skew_join
from footfall.sources.scratch import Scratch

TASK_BYTES = 64 * 2**20
READ_AHEAD_BYTES = 2**20

_SUFFIXES_BY_ROLE = {
    "archive": (".warc", ".warc.gz"),
    "index": (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"),
}
_MEMBER_SCHEMA = "package string, role string, name string, method int, start long, stored_size long, size long"
_ENTRY_SCHEMA = (
    "package string, filename string, offset long, length long, url string, mime string,"
    " digest string"
)
_RECORD_SCHEMA = (
    "package string, start long, record_type string, record_id string, url string, date string,"
    " page_id string, original_page_id string, payload binary, payload_digest string, error string"
)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records from the packages at or below ``path``. See :func:`read_records`."""
    return read_records(read_index(list_members(spark, path)))


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of the ``.wacz`` and ``.zip`` files at or below ``path``, with offsets.

    ``role`` is ``archive``, ``index`` or null. To prevent silent data loss, the job fails with an
    error naming the package if its ZIP directory is corrupt, or its archives are ZIP-compressed or
    have no index. A folder without packages returns no rows.
    """
    files = spark.read.load(
        str(path), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{wacz,zip}"
    )
    packages = files.select(col("_metadata.file_path").alias("package"))
    return Scratch(spark).save(
        map_partitions(packages, _read_package_members, _MEMBER_SCHEMA)
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return each record's ``url``, ``mime``, ``digest`` and byte range in its ``package``.

    The range is ``length`` bytes from ``start``, which is null if the referenced archive is
    missing.
    """
    indexes = members.filter(col("role") == "index")
    n_partitions = _get_num_partitions(
        members.sparkSession, indexes.agg(F.sum("size")).first()[0]
    )
    entries = map_partitions(
        indexes.repartition(n_partitions, "package", "name"),
        _read_index_partition,
        _ENTRY_SCHEMA,
    )
    archives = (
        members.filter(col("role") == "archive")
        .groupBy("package", regexp_replace("name", "^archive/", "").alias("filename"))
        .agg(F.max("start").alias("start"))
    )
    start = (col("start") + col("offset")).alias("start")
    joined = skew_join(entries, archives, ["package", "filename"], "left")
    return joined.select("url", "mime", "digest", "package", start, "length")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for every row of ``index``, including duplicate rows.

    Each row has the record's location, ``record_type``, ``record_id``, ``url``, ``date`` and
    ``page_id``, its full ``payload``, and the ``payload_digest`` of the bytes that were read. A
    revisit gets the payload of the first record in ``index`` with the same digest, and that
    record's page id as ``original_page_id``. A corrupt record, or a revisit without an original,
    has an ``error`` and no payload.
    """
    index, metrics = Scratch(index.sparkSession).save_and_measure(
        index.select("mime", "digest", "package", "start", "length"),
        size=F.sum("length"),
    )
    is_revisit = col("mime").eqNullSafe(REVISIT_MIME)
    location = struct("package", "start", "length")
    originals = (
        index.filter(~is_revisit)
        .groupBy("digest")
        .agg(F.min(location).alias("original"))
    )
    revisits = skew_join(index.filter(is_revisit), originals, ["digest"], "left")
    entries = revisits.unionByName(index.filter(~is_revisit), allowMissingColumns=True)
    entries = entries.select("package", "start", "length", "original")
    n_partitions = _get_num_partitions(index.sparkSession, metrics["size"])
    partitioned = entries.repartitionByRange(n_partitions, "package", "start")
    return map_partitions(
        partitioned.sortWithinPartitions("package", "start"),
        _fetch_records,
        _RECORD_SCHEMA,
    )


def _get_num_partitions(spark: SparkSession, total_bytes: int | None) -> int:
    return max(spark.sparkContext.defaultParallelism, (total_bytes or 0) // TASK_BYTES)


def _open_package(package: str) -> NativeFile:
    # Spark does not percent-encode non-ASCII characters in URIs.
    filesystem, path = FileSystem.from_uri(quote(package, safe=punctuation))
    return filesystem.open_input_file(path)


def _read_package_members(packages: Iterator[dict]) -> Iterator[dict]:
    for package in packages:
        yield from _tag_with_package(
            package["package"], _read_validated_members(package["package"])
        )


def _read_index_partition(indexes: Iterator[dict]) -> Iterator[dict]:
    for index in indexes:
        member = Member(*(index[name] for name in Member._fields))
        yield from _tag_with_package(
            index["package"], _read_index_entries(index["package"], member)
        )


def _tag_with_package(package: str, rows: Iterator[dict]) -> Iterator[dict]:
    """Add the package URI to each row and to any parsing or validation error."""
    try:
        yield from (row | {"package": package} for row in rows)
    except (ValueError, KeyError) as error:
        raise ValueError(f"{package} cannot be read: {error}") from error


def _read_validated_members(package: str) -> Iterator[dict]:
    roles = set()
    with _open_package(package) as file:
        for member in iter_members(file):
            role = next(
                (
                    name
                    for name, suffixes in _SUFFIXES_BY_ROLE.items()
                    if member.name.endswith(suffixes)
                ),
                None,
            )
            if role == "archive" and member.method != STORED:
                raise ValueError(
                    f"{member.name} is packed, so it has no ranges to read"
                )
            roles.add(role)
            yield member._asdict() | {"role": role}
    if "archive" in roles and "index" not in roles:
        raise ValueError("its archives have no index")


def _read_index_entries(package: str, member: Member) -> Iterator[dict]:
    with _open_package(package) as file:
        stream = open_member(file, member)
        for line in gzip.open(stream) if member.name.endswith(".gz") else stream:
            if line.strip() and not line.startswith(b"!meta "):
                fields = json.loads(line.split(b" ", 2)[-1])
                yield fields | {
                    name: int(fields[name]) for name in ("offset", "length")
                }


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    with closing(_RangeReader(READ_AHEAD_BYTES)) as sequential_reader, closing(
        _RangeReader(0)
    ) as random_access_reader:
        for entry in entries:
            row = {"package": entry["package"], "start": entry["start"]}
            try:
                record = sequential_reader.record(entry)
                row |= _record_to_row(record)
                if row["record_type"] == "revisit":
                    if not entry["original"]:
                        raise ValueError("the revisited record is not in the index")
                    record = random_access_reader.record(entry["original"])
                    row["original_page_id"] = record.headers.get("warc-page-id")
                row |= {
                    "payload": record.payload,
                    "payload_digest": _verify_digest(record),
                }
            except ValueError as error:
                row["error"] = str(error)
            yield row


def _record_to_row(record: Record) -> dict:
    return {
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "date": record.headers.get("warc-date"),
        "page_id": record.headers.get("warc-page-id"),
    }


def _verify_digest(record: Record) -> str:
    """Return the payload digest, verifying it against the declared one if that is Base32 SHA-1."""
    digest = compute_payload_digest(record.payload)
    algorithm, _, declared = record.headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if (
        algorithm == "sha1"
        and len(declared) == len(digest)
        and declared.upper() != digest
    ):
        raise ValueError("the payload does not match its digest")
    return digest


class _RangeReader:
    """Buffered byte-range reader for one package at a time. Nearby records share a single read."""

    def __init__(self, read_ahead: int):
        self._read_ahead = read_ahead
        self._package = None
        self._file = None
        self._start = 0
        self._held = b""

    def record(self, location: dict) -> Record:
        package = location["package"]
        start = location["start"]
        length = location["length"]
        if package != self._package:
            self.close()
            self._package, self._file, self._held = package, _open_package(package), b""
        if start is None or not 0 <= start <= start + length <= self._file.size():
            raise ValueError("the index names a place outside the package's archives")
        if not self._start <= start <= start + length <= self._start + len(self._held):
            self._start = start
            self._held = self._file.read_at(max(length, self._read_ahead), start)
        return parse_record(
            self._held[start - self._start : start - self._start + length]
        )

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
