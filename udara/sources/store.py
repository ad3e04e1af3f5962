"""A folder of Parquet tables that jobs append to and rewrite safely.

Each table lives in ``<root>/<name>/`` as generations ``gen=<n>``. Appends
add files to the newest generation. A rewrite (an upsert result) is written
to a new generation and only becomes visible when its ``_SUCCESS`` marker
exists, so a job never overwrites the files it is reading and a stopped
rewrite leaves the previous generation in force. Appends are made
repeatable by the callers, which anti-join new rows against what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from udara.sources.tables import read_table, schema_of


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _generations(self, name: str, committed: bool = True) -> list[int]:
        """Numbers of the table's generations, with ``committed`` only of complete ones."""
        base = self._path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        gens = []
        for st in self._fs.listStatus(base):
            n = st.getPath().getName()
            if n.startswith("gen=") and not (
                    committed and not self._fs.exists(self._path(f"{st.getPath().toString()}/_SUCCESS"))):
                gens.append(int(n[4:]))
        return sorted(gens)

    def _gen_path(self, name: str, gen: int) -> str:
        return f"{self.root}/{name}/gen={gen:06d}"

    def exists(self, name: str) -> bool:
        return bool(self._generations(name))

    def read(self, name: str) -> DataFrame:
        gens = self._generations(name)
        if not gens:
            raise FileNotFoundError(f"table {name} has no committed generation under {self.root}")
        path = self._gen_path(name, gens[-1])
        if name in ("regions", "readings", "upload_rows", "payloads", "models", "forecasts", "validations",
                    "index_history", "areas"):
            return self.spark.read.schema(schema_of(name)).parquet(path)
        return self.spark.read.parquet(path)

    def rewrite(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next generation of ``name``; it replaces the previous one when complete.

        A number that a stopped rewrite has begun isn't used again.
        """
        gens = self._generations(name, committed=False)
        path = self._gen_path(name, (gens[-1] + 1) if gens else 1)
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current generation of ``name`` (creating the first one if needed)."""
        gens = self._generations(name)
        if not gens:
            self.rewrite(name, df)
            return
        df.write.mode("append").parquet(self._gen_path(name, gens[-1]))

    def seed_from(self, tables_dir: str, names) -> None:
        """Copy stored tables into the store as their first generation, once."""
        for name in names:
            if not self.exists(name):
                self.rewrite(name, read_table(self.spark, tables_dir, name))
