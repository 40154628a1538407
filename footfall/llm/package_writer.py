"""Write pages as ZIP packages of WARC archives with their indexes, in the WACZ layout."""

import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import chain
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from footfall.llm.tasks import map_partitions
from footfall.llm.warc import (
    build_index_line,
    build_page_record,
    compute_payload_digest,
)
from footfall.operators.frames import skew_join
from footfall.sources.files import Folder
from footfall.sources.scratch import Scratch


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to an empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits of it. Each task writes one package, rolling
    over to a new archive after ``archive_bytes``. A package is written to a temporary file and
    renamed when complete, so a retried task overwrites its own output. Returns each ``package``
    with its number of ``records``.

    Null html is written as an empty payload, and a page without a URL gets a URN. Null ids sort
    last, the URL breaks ties, and exact duplicates of the first page are also written as responses.
    Other columns are ignored, and empty input leaves the folder empty.
    """
    output_folder = Folder(pages.sparkSession, folder)
    scratch = Scratch(pages.sparkSession)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    output_folder.make("")
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        struct(isnull("page_id").alias("unnumbered"), "page_id", "url").alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )

    candidates = pages.filter(octet_length("payload") >= min_revisit_bytes)
    candidates = scratch.save(candidates.select("page", "content"))
    originals = candidates.groupBy("content").agg(F.min("page").alias("original"))
    revisits = skew_join(candidates, originals, ["content"]).filter(
        col("page") != col("original")
    )
    records = pages.join(scratch.save(revisits.distinct()), ["page", "content"], "left")

    write_partition = partial(
        _write_package,
        folder=output_folder.uri,
        at=captured_at,
        archive_bytes=archive_bytes,
    )
    records = records.select("page.page_id", "page.url", "payload", "original")
    return scratch.save(
        map_partitions(records, write_partition, "package string, records long")
    )


def _write_package(
    pages: Iterator[dict], folder: str, at: datetime, archive_bytes: int
) -> Iterator[dict]:
    if (page := next(pages, None)) is None:
        return
    filesystem, path = FileSystem.from_uri(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}.wacz"
    temp_path = f"{path}/.{uuid4().hex}.draft"
    resources, n_records = [], 0
    with filesystem.open_output_stream(
        temp_path, None, 2**20
    ) as out, zipfile.ZipFile(out, "w") as package:
        while page is not None:
            stem, index_lines = f"data-{len(resources) // 2:05d}", []
            records = _generate_archive_records(
                chain([page], pages), f"{stem}.warc.gz", at, archive_bytes, index_lines
            )
            resources.append(
                _write_stored_member(package, f"archive/{stem}.warc.gz", records)
            )
            resources.append(
                _write_stored_member(
                    package, f"indexes/{stem}.cdxj", sorted(index_lines)
                )
            )
            n_records, page = n_records + len(index_lines), next(pages, None)
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_stored_member(
            package, "datapackage.json", [json.dumps(manifest).encode()]
        )
    filesystem.move(temp_path, f"{path}/{filename}")
    yield {"package": f"{folder}/{filename}", "records": n_records}


def _generate_archive_records(
    pages: Iterator[dict],
    filename: str,
    at: datetime,
    archive_bytes: int,
    index_lines: list[bytes],
) -> Iterator[bytes]:
    """Yield page records until ``archive_bytes`` is reached, appending to ``index_lines``."""
    offset = 0
    for page in pages:
        digest = compute_payload_digest(page["payload"])
        record = build_page_record(page, digest, at)
        index_lines.append(
            build_index_line(
                page, digest, at, filename=filename, offset=offset, length=len(record)
            )
        )
        yield record
        offset += len(record)
        if offset >= archive_bytes:
            return


def _write_stored_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write a member uncompressed to allow byte-range reads, and return its manifest entry."""
    digest, size = sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
