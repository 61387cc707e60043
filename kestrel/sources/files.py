"""File sources: landed tick CSV files, sample TSV files, style-request JSON and strategy log folders.

Each reader is a distributed Spark scan of a path or glob. Keys that live in
the path (a tick file's symbol and date, a log's file name) come from the
scan's ``_metadata.file_path``, so no file list is built on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

# Header labels of the landed tick CSV files (GB2312) and the column each becomes.
TICK_HEADERS = {
    "时间": "time", "成交量": "volume", "最新价": "last", "累计成交量": "cum_volume", "累计成交额": "cum_value",
    "最高价": "high", "最低价": "low", "开盘价": "open", "昨收盘": "pre_close",
}
# Book levels: bid price and size are 买N价 and 买N量, ask price and size 卖N价 and 卖N量, for N = 1..10.
BOOK_LEVELS = 10
BID_PRICE, BID_QTY, ASK_PRICE, ASK_QTY = "买{}价", "买{}量", "卖{}价", "卖{}量"
# Prices in the files are scaled by 10,000; times, volumes, traded value and book sizes are not.
PRICE_SCALE = 10_000.0


def _number(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def tick_time_ms(hhmmssmmm: Column) -> Column:
    """An exchange time ``HHMMSSmmm`` as milliseconds since midnight."""
    t = hhmmssmmm.cast("long")
    return ((t / 10_000_000).cast("long") * 3_600_000 + (t / 100_000).cast("long") % 100 * 60_000
            + (t / 1000).cast("long") % 100 * 1000 + t % 1000)


def tick_csv(spark: SparkSession, path: str, encoding: str = "GB2312") -> DataFrame:
    """Raw tick files ``.../<yyyyMMdd>/<symbol>.csv``: every header column as text, plus the path's
    ``symbol`` and ``trade_date``. GB2312 needs ``spark.sql.legacy.javaCharsets=true``."""
    raw = spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False).csv(path)
    file = F.col("_metadata.file_path")
    return raw.select("*", F.regexp_extract(file, r"([^/]+)\.csv$", 1).alias("symbol"),
                      F.to_date(F.regexp_extract(file, r"/(\d{8})/[^/]+$", 1), "yyyyMMdd").alias("trade_date"))


def tick_normalize(raw: DataFrame) -> DataFrame:
    """Tick rows in the ``ticks`` layout: names mapped, text coerced to numbers, prices divided by
    10,000, the book as ``bids`` and ``asks`` arrays. Rows whose time does not parse (a second header
    line) drop; other unparseable cells stay NULL."""
    name = {v: k for k, v in TICK_HEADERS.items()}

    def price(label: str) -> Column:
        return _number(F.col(f"`{label}`")) / F.lit(PRICE_SCALE)

    def level(p: str, q: str, i: int) -> Column:
        return F.struct(price(p.format(i)).alias("price"),
                        _number(F.col(f"`{q.format(i)}`")).cast("long").alias("qty"))

    time = _number(F.col(f"`{name['time']}`"))
    out = raw.where(time.isNotNull()).select(
        "symbol", "trade_date", tick_time_ms(time).alias("time_ms"),
        *[price(name[c]).alias(c) for c in ("last", "open", "high", "low", "pre_close")],
        _number(F.col(f"`{name['volume']}`")).cast("long").alias("volume"),
        _number(F.col(f"`{name['cum_volume']}`")).cast("long").alias("cum_volume"),
        _number(F.col(f"`{name['cum_value']}`")).alias("cum_value"),
        F.array(*[level(BID_PRICE, BID_QTY, i) for i in range(1, BOOK_LEVELS + 1)]).alias("bids"),
        F.array(*[level(ASK_PRICE, ASK_QTY, i) for i in range(1, BOOK_LEVELS + 1)]).alias("asks"))
    return out


def sample_tsv(spark: SparkSession, path: str, customer_fields: Sequence[str], product_fields: Sequence[str],
               scoring: bool = False) -> DataFrame:
    """Headerless tab-separated samples: ``label``, the customer fields, then the product fields, all as
    text. Scoring files start with ``customer_id`` and ``product_id``."""
    names = (["customer_id", "product_id"] if scoring else []) + ["label", *customer_fields, *product_fields]
    schema = StructType([StructField(n, StringType()) for n in names])
    return spark.read.option("sep", "\t").option("header", False).schema(schema).csv(path)


def field_list(spark: SparkSession, path: str) -> list[str]:
    """Field names from a one-line tab-separated side file (a handful of names)."""
    line = spark.read.text(path).where(F.trim("value") != "").first()
    return [f.strip() for f in line["value"].split("\t") if f.strip()] if line else []


LEVELS = MapType(StringType(), MapType(StringType(), DoubleType()))
REQUEST = StructType([StructField("bench", LEVELS), StructField("product", LEVELS),
                      StructField("num", StringType())])
DEFAULT_WINDOW = 1400


def _series(req: DataFrame, field: str, name: str, value: str) -> DataFrame:
    by_name = req.select("request", F.explode(f"r.{field}").alias(name, "_dates"))
    d = F.col("_d")
    day = F.coalesce(F.try_to_timestamp(d, F.lit("yyyyMMdd")), F.try_to_timestamp(d, F.lit("yyyy-MM-dd"))).cast("date")
    return by_name.select("request", name, F.explode("_dates").alias("_d", value)).select(
        "request", name, day.alias("trade_date"), value)


def style_requests(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Style requests, one JSON document per line: ``{"bench": {name: {date: level}}, "product":
    {name: {date: nav}}, "num": n}``. Returns ``(funds, benchmarks, windows)``: fund levels
    ``(request, fund_id, trade_date, level)``, benchmark levels ``(request, index_code, trade_date,
    level)`` and ``(request, num)``, with ``num`` 1400 when absent."""
    text = spark.read.text(path).where(F.trim("value") != "")
    req = text.select(F.concat_ws(":", F.col("_metadata.file_path"), F.monotonically_increasing_id().cast("string"))
                      .alias("request"), F.from_json("value", REQUEST).alias("r")).where(F.col("r").isNotNull())
    funds = _series(req, "product", "fund_id", "level")
    benchmarks = _series(req, "bench", "index_code", "level")
    windows = req.select("request", F.coalesce(F.col("r.num").try_cast("int"), F.lit(DEFAULT_WINDOW)).alias("num"))
    return funds, benchmarks, windows


def log_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(file, text)``: each log file of a folder or glob as one text; a file must fit in one task."""
    return spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))


def factor_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A factor catalogue file ``factor_id, factor_name, style_id, style_name`` (with a header), trimmed."""
    names = ["factor_id", "factor_name", "style_id", "style_name"]
    raw = spark.read.option("header", True).schema(StructType([StructField(n, StringType()) for n in names])).csv(path)
    return raw.select(*[F.trim(F.col(n)).alias(n) for n in names]).where(F.col("factor_id") != "")
