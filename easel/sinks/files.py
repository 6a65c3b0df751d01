"""Writing image bytes and store records from executors.

Spark has no sink for "one file per row", so these run inside ``mapInPandas``: each task writes
its rows' files through ``pyarrow.fs`` (local, HDFS or object-store paths) and returns one
report row per file. Every file is written to a temporary name and renamed into place, so a
retried or speculative task leaves the same bytes behind.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import re
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle

# The functions below run on executors; shipping them by value means the executors need
# pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(path: str):
    from pyarrow import fs

    # Hadoop's names of the same addresses.
    path = re.sub("^file:/+", "/", re.sub("^s3[an]://", "s3://", path))
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def put_bytes(base: str, relative: str, data: bytes) -> None:
    """Write ``data`` at ``base/relative``, creating folders and replacing any existing file."""
    if {"", ".", ".."} & set(relative.split("/")):
        raise ValueError(f"{relative!r} does not name a file below the folder")
    filesystem, root = _filesystem(base)
    target = posixpath.join(root, relative)
    filesystem.create_dir(posixpath.dirname(target), recursive=True)
    tmp = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, target)


def stage_batches(base: str):
    """``mapInPandas`` function: write each row's ``content`` at ``base/path``.

    Input columns ``path, fileid, content``; output ``path, fileid, length, sha256``, with
    nulls (and nothing written) for files without bytes. A file that can't be written has its
    length but no digest, and the others go on.
    """
    def run(batches):
        for pdf in batches:
            lengths, digests = [], []
            for rel, content in zip(pdf["path"], pdf["content"]):
                if content is None:
                    lengths.append(None)
                    digests.append(None)
                    continue
                data = bytes(content)
                lengths.append(len(data))
                try:
                    put_bytes(base, rel, data)
                    digests.append(hashlib.sha256(data).hexdigest())
                except (OSError, ValueError):
                    digests.append(None)
            yield pd.DataFrame({
                "path": pdf["path"], "fileid": pdf["fileid"],
                "length": pd.array(lengths, dtype="Int64"), "sha256": pd.array(digests, dtype="string"),
            })
    return run


class FolderStoreWriter:
    """A store writer that keeps each product as ``products/<handle>.json`` and its images as
    ``images/<handle>/<position>-<filename>`` below ``base``. Writing the same product twice
    replaces it, so publishing is idempotent per handle."""

    def __init__(self, base: str):
        self.base = base

    def put_product(self, handle: str, record: dict) -> None:
        name = hashlib.sha1(handle.encode("utf-8")).hexdigest()
        put_bytes(self.base, f"products/{name}.json", json.dumps(record, ensure_ascii=False).encode("utf-8"))

    def put_image(self, handle: str, position: int, filename: str, content: bytes) -> None:
        name = hashlib.sha1(handle.encode("utf-8")).hexdigest()
        put_bytes(self.base, f"images/{name}/{position:04d}-{filename}", content)


def create_collections(writer):
    """``mapInPandas`` function creating collections by ``writer.put_collection(title)``; one outcome each."""
    def run(batches):
        for pdf in batches:
            errors = []
            for title in pdf["title"]:
                try:
                    writer.put_collection(title)
                    errors.append(None)
                except Exception as exc:
                    errors.append(f"{type(exc).__name__}: {exc}")
            status = ["ok" if e is None else "failed" for e in errors]
            yield pd.DataFrame({"title": pdf["title"], "status": status, "error": pd.array(errors, dtype="string")})
    return run


def publish_products(writer):
    """``mapInPandas`` function sending product records through ``writer``; one outcome each.

    A row's ``images``, if it has any, is the JSON text of the list that replaces the product's photos.
    """
    def run(batches):
        for pdf in batches:
            status, errors = [], []
            for row in pdf.to_dict("records"):
                try:
                    record = {k: row[k] for k in ("title", "body_html", "product_type", "tags", "vendor")}
                    record["handle"] = row["handle"]
                    record["variants"] = [{"price": row["price"]}]
                    if record["title"] is None:
                        record.pop("title")
                    if row.get("images") is not None:
                        record["images"] = json.loads(row["images"])
                    writer.put_product(row["handle"], record)
                    status.append("ok")
                    errors.append(None)
                except Exception as exc:
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"handle": pdf["handle"], "status": status, "error": pd.array(errors, dtype="string")})
    return run


def publish_images(writer):
    """``mapInPandas`` function sending image rows through ``writer``; one outcome per image."""
    def run(batches):
        for pdf in batches:
            status, errors = [], []
            for handle, pos, name, content in zip(pdf["handle"], pdf["image_position"], pdf["filename"], pdf["content"]):
                try:
                    if content is None:
                        raise ValueError("image bytes are missing")
                    writer.put_image(handle, int(pos), name, bytes(content))
                    status.append("ok")
                    errors.append(None)
                except Exception as exc:
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "handle": pdf["handle"], "image_position": pdf["image_position"],
                "status": status, "error": pd.array(errors, dtype="string"),
            })
    return run
