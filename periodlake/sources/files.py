"""Files of a lake: one way to reach, list and move them, on the driver and in tasks.

Roots are paths or URIs with the schemes that Hadoop knows, single-slash
``file:/`` included.  Names below a root are plain text, parted by '/', and
are passed on byte for byte, so spaces and accents need no encoding.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from periodlake.session import ship_package

LISTING_SCHEMA = "root string, path string, size bigint"

# A month kept as a folder: everything below it belongs to the one month.
_MONTH_FOLDER = re.compile(r"(data/[^/]+/[^/]+\.parquet)/")


def open_root(root: str) -> tuple[pafs.FileSystem, str]:
    """File system of a root, and the root's path in it."""
    scheme, colon, rest = root.partition(":")
    if not colon or "/" in scheme:
        return pafs.LocalFileSystem(), root.rstrip("/") or "/"
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.strip("/")
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    fs, base = pafs.FileSystem.from_uri(f"{scheme}:{rest}")
    return fs, base.rstrip("/")


class LakeFS:
    """Names, sizes and moves under one root (metadata only; no file passes through here)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs, self._base = open_root(self.root)

    def path(self, rel: str) -> str:
        """Full name of ``rel``, in the form in which the root was given."""
        return f"{self.root}/{rel}" if rel else self.root

    def _p(self, rel: str) -> str:
        return f"{self._base}/{rel}" if rel else self._base

    def _info(self, rel: str) -> pafs.FileInfo:
        return self._fs.get_file_info(self._p(rel))

    def exists(self, rel: str) -> bool:
        return self._info(rel).type != pafs.FileType.NotFound

    def is_dir(self, rel: str) -> bool:
        return self._info(rel).type == pafs.FileType.Directory

    def mkdirs(self, rel: str) -> None:
        self._fs.create_dir(self._p(rel), recursive=True)

    def move(self, src_rel: str, dst_rel: str) -> None:
        """Rename a file or folder; a file takes the place of an older one in one step."""
        if "/" in dst_rel:
            self.mkdirs(dst_rel.rsplit("/", 1)[0])
        self._fs.move(self._p(src_rel), self._p(dst_rel))

    def delete(self, rel: str) -> None:
        """Delete a file or folder that the running job made itself."""
        if self.is_dir(rel):
            self._fs.delete_dir(self._p(rel))
        else:
            self._fs.delete_file(self._p(rel))

    def size(self, rel: str) -> int:
        """Total bytes of the data files under a path (a file or a folder)."""
        info = self._info(rel)
        if info.type != pafs.FileType.Directory:
            return int(info.size or 0)
        inside = self._fs.get_file_info(pafs.FileSelector(self._p(rel), recursive=True))
        return sum(i.size for i in inside if i.type == pafs.FileType.File and is_data(i.base_name))

    def children(self, rel: str) -> list[str]:
        """Names directly below a folder, sorted; none if it doesn't exist."""
        found = self._fs.get_file_info(pafs.FileSelector(self._p(rel), allow_not_found=True))
        return sorted(i.base_name for i in found)

    def read(self, rel: str) -> bytes | None:
        """A small file's content, or None if there is no such file."""
        if not self.exists(rel):
            return None
        with self._fs.open_input_stream(self._p(rel)) as f:
            return f.read()

    def write(self, rel: str, content: bytes) -> None:
        """Write a small file under a temporary name, then move it to its own."""
        staged = f"{rel}.part-{uuid.uuid4().hex[:12]}"
        if "/" in rel:
            self.mkdirs(rel.rsplit("/", 1)[0])
        with self._fs.open_output_stream(self._p(staged)) as f:
            f.write(content)
        self.move(staged, rel)

    def create(self, rel: str, content: bytes) -> bool:
        """Create a small file, unless there is one of that name; only one of several runs succeeds."""
        if isinstance(self._fs, pafs.LocalFileSystem):
            try:
                with open(self._p(rel), "xb") as f:
                    f.write(content)
            except FileExistsError:
                return False
            return True
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(self.path(rel))
        try:
            out = target.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(target, False)
        except Py4JJavaError:
            if self.exists(rel):
                return False
            raise
        out.write(bytearray(content))
        out.close()
        return True

    def set_aside(self, rel: str) -> str:
        """Move a month out of the lake, to a name of its own below ``superseded/``.

        How long such months are kept is for the storage's retention rules to say.
        """
        aside = f"superseded/{uuid.uuid4().hex[:12]}/{rel}"
        self.move(rel, aside)
        return aside

    def replace_month(self, staged_rel: str, final_rel: str) -> None:
        """Move a complete staged month to its final name, and an older one of that name aside."""
        aside = self.set_aside(final_rel) if self.exists(final_rel) else None
        try:
            self.move(staged_rel, final_rel)
        except OSError:
            if aside:
                self.move(aside, final_rel)
            raise


def is_data(name: str) -> bool:
    """Whether a file in a month folder holds records (markers and checksums don't)."""
    return not name.startswith(("_", "."))


def _checksums(names: set[str]) -> set[str]:
    """Checksum files that the storage keeps beside the files they belong to."""
    return {n for n in names if (m := re.fullmatch(r"((?:.*/)?)\.([^/]+)\.crc", n, re.S)) and m[1] + m[2] in names}


def _listed(root: str, below: str, deep: bool) -> Iterator[tuple[str, int]]:
    """(path, size) of the files below one folder of a root, a month kept as a folder being one entry."""
    fs, base = open_root(root)
    start = f"{base}/{below}" if below else base
    found = fs.get_file_info(pafs.FileSelector(start, recursive=deep, allow_not_found=True))
    sizes = {i.path[len(base) + 1 :]: i.size for i in found if i.type == pafs.FileType.File}
    months = {i.path[len(base) + 1 :]: 0 for i in found
              if deep and i.type == pafs.FileType.Directory and _MONTH_FOLDER.fullmatch(i.path[len(base) + 1 :] + "/")}
    hidden = _checksums(set(sizes))
    for path, size in sizes.items():
        if month := _MONTH_FOLDER.match(path):
            months[month[1]] += size if is_data(path.rsplit("/", 1)[1]) else 0
        elif path not in hidden:
            yield path, size
    yield from months.items()


def list_lake(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """(root, path, size) of every file under the given roots (name -> path or URI), at any depth.

    A month kept as a folder is one row with the length of its data files.
    Checksum files of the storage are left out, and a root that doesn't exist
    has no rows.  The driver looks two levels deep; each folder found there,
    such as one family's months, is listed by a task.
    """
    ship_package(spark)
    work = []
    for name, root in roots.items():
        lake = LakeFS(spark, root)
        work.append((name, root, "", False))
        for top in lake.children(""):
            if top == "data":
                work.append((name, root, top, False))
                work += [(name, root, f"data/{f}", True) for f in lake.children(top) if lake.is_dir(f"data/{f}")]
            elif lake.is_dir(top):
                work.append((name, root, top, True))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item in batch.to_pylist():
                rows = list(_listed(item["uri"], item["below"], item["deep"]))
                yield pa.RecordBatch.from_pydict({
                    "root": pa.array([item["root"]] * len(rows), pa.string()),
                    "path": pa.array([p for p, _ in rows], pa.string()),
                    "size": pa.array([n for _, n in rows], pa.int64())})

    folders = spark.createDataFrame(work, "root string, uri string, below string, deep boolean")
    return folders.repartition(max(1, min(len(work), 4096))).mapInArrow(look, LISTING_SCHEMA)


def restore_objects(objects: DataFrame, base: str) -> dict[str, str]:
    """Lay a lake archived as rows (root, path, content) out as files below ``base``.

    Returns the path of each root in the archive.  Copies of a row are written
    once; each file appears under its name only when complete.
    """
    spark = objects.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, top = open_root(base)
        for batch in batches:
            for root, path, content in zip(*(batch.column(c) for c in ("root", "path", "content")), strict=True):
                target = f"{top}/{root.as_py()}/{path.as_py()}"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                staged = f"{target}.restore-{uuid.uuid4().hex[:12]}"
                with fs.open_output_stream(staged) as f:
                    f.write(content.as_buffer())
                fs.move(staged, target)
            yield batch.select(["root"])

    once = objects.select("root", "path", "content").dropDuplicates(["root", "path"])
    names = once.mapInArrow(write, "root string").distinct().collect()
    return {r["root"]: f"{base.rstrip('/')}/{r['root']}" for r in names}
