"""Plain binary files that Spark writes and workers map into memory."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers; ascending ones shrink to the bytes of their steps."""
    steps = np.diff(numbers.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def write_blobs(rows: DataFrame, content: str, path: str) -> None:
    """Write each row's binary ``content`` to a file of its own below ``path``, in any store Spark writes to.

    The text writer copies the bytes as they are; one line feed follows them.
    """
    rows.select(F.col(content).cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def blob_files(spark: SparkSession, path: str) -> list[str]:
    """The files below ``path`` as names that ``map_blob`` opens on any executor.

    Files of a mounted folder are mapped where they lie. From other stores
    Spark copies each file once to every executor that asks for it.
    """
    found = [r.path for r in spark.read.format("binaryFile").load(path).where("length > 1").select("path").collect()]
    names = []
    for uri in sorted(found):
        if urlparse(uri).scheme == "file":
            names.append(unquote(urlparse(uri).path))
        else:
            spark.sparkContext.addFile(uri)
            names.append(uri.rsplit("/", 1)[-1])
    return names


def map_blob(name: str) -> np.ndarray:
    return np.memmap(name if name.startswith("/") else SparkFiles.get(name), np.uint8, mode="r")
