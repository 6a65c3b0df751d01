"""Path expressions for staged images and manifests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_path(folder: Column | str, *parts: Column | str) -> Column:
    """``folder/sheet/lot/filename`` with every name kept exactly."""
    cols = [F.col(p) if isinstance(p, str) else p for p in (folder, *parts)]
    return F.concat_ws("/", *cols)


def first_folder(path: Column) -> Column:
    """The path up to and including its last ``/`` ('' when it has none)."""
    return F.regexp_extract(path, r"^.+/", 0)


def strip_prefix(path: Column, prefix: Column) -> Column:
    """Cut as many characters as ``prefix`` has off the front of ``path``; the cut is by length."""
    return path.substr(F.length(prefix) + 1, F.greatest(F.length(path), F.lit(1)))
