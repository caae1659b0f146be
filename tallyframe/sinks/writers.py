"""Output writers.

Text outputs are ``a TAB b`` lines with ``\\n`` line ends and no header.  Nulls are
written as empty fields (``concat_ws`` alone would skip them and shift columns).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Spark's Avro file format, addressed by class so that no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    T.StringType: "string", T.IntegerType: "int", T.LongType: "long",
    T.FloatType: "float", T.DoubleType: "double", T.BooleanType: "boolean",
}


def tab_lines(df: DataFrame, columns: list[str] | None = None, sep: str = "\t") -> Column:
    """One text column joining ``columns`` with ``sep``; nulls become empty fields."""
    columns = columns or df.columns
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")


def write_tab_text(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Tab-separated lines, no header, in the order of ``df``'s partitions."""
    df.select(tab_lines(df, columns)).write.mode(mode).option("lineSep", "\n").text(path)


def write_sharded_tab_text(df: DataFrame, path: str, key: str, shards: int = 2,
                           mode: str = "overwrite") -> None:
    """Exactly ``shards`` files with disjoint keys, each sorted by ``key``.

    Keys are hash partitioned, as a fixed number of reducers would do, and each shard is
    sorted locally; only the two small sort runs are ordered, never the whole output.
    """
    out = df.repartition(shards, key).sortWithinPartitions(key)
    out.select(tab_lines(df)).write.mode(mode).option("lineSep", "\n").text(path)


def write_bucketed_tab_text(df: DataFrame, path: str, bucket: str, order: list[Column],
                            columns: list[str], mode: str = "overwrite") -> None:
    """One sub-folder ``<bucket>=<value>`` per bucket present, each sorted by ``order``.

    Sorting by the bucket first satisfies the writer's own ordering requirement, so Spark
    adds no sort of its own that could disturb ``order``.
    """
    out = df.repartition(F.col(bucket)).sortWithinPartitions(F.col(bucket), *order)
    (out.select(F.col(bucket), tab_lines(df, columns))
        .write.mode(mode).partitionBy(bucket).option("lineSep", "\n").text(path))


def read_tab_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read separator-joined lines written by these writers back under ``schema``.

    Fields are cut from the end of the line, so only the first field may itself contain
    the separator (a word or a genre never does, but a free-text first column is safe).
    Partition columns of the folder layout are kept in front.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    n = len(schema.fields)
    esc = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    pattern = "(?s)\\A(.*)" + "".join(esc + "([^" + esc + "]*)" for _ in range(n - 1)) + "\\z"
    cols = [F.regexp_extract(F.col("value"), pattern, i + 1).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(*extra, *cols)


def write_headed_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Tab-separated with a header row, Unix newlines, quotes only where a value needs them."""
    (df.write.mode(mode)
       .option("sep", "\t").option("header", "true").option("lineSep", "\n")
       .option("quote", '"').option("escape", '"').option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Comma-separated with a header; fields holding a comma, quote or line break are quoted,
    inner quotes doubled; null is an empty unquoted field, an empty string is ``""``."""
    (df.write.mode(mode)
       .option("sep", ",").option("header", "true").option("lineSep", "\n")
       .option("quote", '"').option("escape", '"').option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def write_pipe_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """``a|b|c`` lines, null as an empty field, no quoting and no header."""
    write_tab_text_sep(df, path, "|", mode)


def write_tab_text_sep(df: DataFrame, path: str, sep: str, mode: str = "overwrite") -> None:
    df.select(tab_lines(df, None, sep)).write.mode(mode).option("lineSep", "\n").text(path)


def avro_schema(name: str, fields: list[tuple[str, str, str]], namespace: str = "tallyframe") -> str:
    """Avro record schema text from (field, avro type, order) triples; no field is nullable."""
    out = []
    for fname, ftype, order in fields:
        f = {"name": fname, "type": ftype}
        if order and order != "ascending":
            f["order"] = order
        out.append(f)
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": out})


def sort_by_avro_schema(df: DataFrame, schema_json: str) -> DataFrame:
    """Sort ``df`` by the record's fields in schema order, each ascending unless the field
    declares ``"order": "descending"``; fields declaring ``"order": "ignore"`` are skipped."""
    order = []
    for f in json.loads(schema_json)["fields"]:
        kind = f.get("order", "ascending")
        if kind == "ignore":
            continue
        order.append(F.col(f["name"]).desc() if kind == "descending" else F.col(f["name"]).asc())
    return df.orderBy(*order)


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "overwrite") -> None:
    """Avro records under the caller's schema.  Avro neither sorts nor narrows types, so
    sort and cast ``df`` first."""
    df.write.mode(mode).format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


__all__ = ["AVRO_FORMAT", "avro_schema", "read_avro", "read_tab_text", "tab_lines", "write_avro",
           "write_bucketed_tab_text", "write_headed_tsv", "write_pipe_text", "write_quoted_csv",
           "write_sharded_tab_text", "write_tab_text", "write_tab_text_sep", "sort_by_avro_schema"]
