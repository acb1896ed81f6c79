"""A Parquet table kept current from batches of rows, one calendar period at a time.

Used for tables whose key contains a calendar date and whose rows can arrive
late or more than once: the fact table (latest version per key) and the daily
sales table (distinct order lines per day). Below the store's folder lie

- ``rows/<merge>/period=p``: the reduced source rows of a period, such as its
  distinct order lines;
- ``derived/<merge>/period=p``: what is derived from them, such as daily sums;
- ``versions/<number>``: for each period, the merge that last wrote it.

A merge reduces the rows of the periods its batch touches together with the
batch, writes them to new folders and then publishes the next version. Nobody
sees a merge before that, and loading the same rows again changes nothing.
If another merge has meanwhile published one of these periods, the merge starts
again from there. So several writers can feed one store, on file systems where
a rename fails if its target exists (HDFS; for local folders, within one
process). Work per merge grows with the periods a batch touches, not with the
table or with the number of merges before.

A period is the calendar month of the row's date by default, or the day itself
(``unit="day"``) for tables large enough that one day fills many files. Folders
that no version since ``keep_hours`` uses are removed by the object that wrote
them; those of earlier runs stay. A read or merge must not take longer than that.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_COL = "period"
UNITS = ("month", "day")
_publishing = threading.Lock()


class DatePartitionedStore:
    """``reduce`` maps source rows to those worth keeping and must give the same when applied again.

    Without ``derive``, the reduced rows are the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_col: str,
        row_schema: T.StructType,
        reduce: Callable[[DataFrame], DataFrame],
        derive: Callable[[DataFrame], DataFrame] | None = None,
        derived_schema: T.StructType | None = None,
        derived_date_col: str | None = None,
        unit: str = "month",
        keep_hours: float = 24,
    ):
        if unit not in UNITS:
            raise ValueError(f"unit must be one of {UNITS}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.date_col = date_col
        self.row_schema = row_schema
        self.reduce = reduce
        self.derive = derive
        self.derived_schema = derived_schema or row_schema
        self.derived_date_col = derived_date_col or date_col
        self.unit = unit
        self.keep_hours = keep_hours
        self._made: dict[str, float] = {}  # merges of this object, and when they were last seen in use

    def derived(self) -> DataFrame:
        """The table as of its latest version."""
        _, merges = self._latest()
        return self._read("derived", self.derived_schema, merges) if self.derive else self._read("rows", self.row_schema, merges)

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of source rows; one without a date fails the whole batch.

        The batch is read twice, so it must give the same rows each time.
        """
        undated = F.raise_error(F.lit(f"a row of the batch has no {self.date_col}")).cast("date")
        period = F.coalesce(self._period(self.date_col), undated).cast("string")
        # The touched periods are a calendar-bounded list.
        touched = [r[0] for r in batch.select(period).distinct().collect()]
        while touched:
            _, before = self._latest()
            old = {p: before[p] for p in touched if p in before}
            merge = uuid.uuid4().hex
            rows = batch.select(*self.row_schema.names)
            if old:
                rows = rows.unionByName(self._read("rows", self.row_schema, old, batch.sparkSession))
            self._write(self.reduce(rows).select(*self.row_schema.names), "rows", merge, self.date_col)
            written = dict.fromkeys(touched, merge)
            if self.derive:
                derived = self.derive(self._read("rows", self.row_schema, written)).select(*self.derived_schema.names)
                self._write(derived, "derived", merge, self.derived_date_col)
            self._made[merge] = time.time()
            if self._publish(old, written):
                self._remove_unused()
                return

    def _period(self, date_col: str):
        return F.trunc(date_col, "month") if self.unit == "month" else F.col(date_col)

    def _read(self, kind: str, schema: T.StructType, merges: dict[str, str], session: SparkSession | None = None) -> DataFrame:
        if not merges:
            return self.spark.createDataFrame([], schema)
        return (session or self.spark).read.schema(schema).parquet(*(f"{self.path}/{kind}/{m}/{PERIOD_COL}={p}" for p, m in sorted(merges.items())))

    def _write(self, rows: DataFrame, kind: str, merge: str, date_col: str) -> None:
        rows = rows.withColumn(PERIOD_COL, self._period(date_col)).hint("rebalance", PERIOD_COL)
        rows.write.partitionBy(PERIOD_COL).parquet(f"{self.path}/{kind}/{merge}")

    def _hadoop(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{path}")
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, str]]:
        """Number of the latest version and, for each period, the merge that wrote it."""
        folder, files = self._hadoop("versions")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        return number, json.loads(self.spark.read.text(f"{self.path}/versions/{number:012d}", wholetext=True).first()[0])

    def _publish(self, old: dict[str, str], written: dict[str, str]) -> bool:
        """Make ``written`` part of the next version, unless one of its periods is no longer as in ``old``."""
        context = self.spark._jvm.org.apache.hadoop.fs.FileContext
        while True:
            number, merges = self._latest()
            if any(merges.get(p) != old.get(p) for p in written):
                return False
            draft, files = self._hadoop(f"versions/_{uuid.uuid4().hex}")
            out = files.create(draft)
            out.write(bytearray(json.dumps(merges | written).encode()))
            out.close()
            # Versions are never removed: a slow writer could otherwise take a number for the second time.
            target, _ = self._hadoop(f"versions/{number + 1:012d}")
            options = self.spark._sc._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
            try:
                with _publishing:
                    context.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration()).rename(draft, target, options)
                return True
            except Py4JJavaError as error:
                files.delete(draft, False)
                if "FileAlreadyExistsException" not in str(error.java_exception):
                    raise

    def _remove_unused(self) -> None:
        now, used = time.time(), set(self._latest()[1].values())
        for merge, seen in list(self._made.items()):
            if merge in used:
                self._made[merge] = now
            elif now - seen > self.keep_hours * 3600:
                for kind in ("rows", "derived"):
                    folder, files = self._hadoop(f"{kind}/{merge}")
                    files.delete(folder, True)
                del self._made[merge]
