"""Column and table profiles of any flat table.

Per-column work is done in one pass by unpivoting to (column_name, value) and
counting values once; distinct counts, top values and modes all derive from that
value-count table instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.aliases import conform_names
from storelens.functions.dates import any_probe_date
from storelens.functions.numeric import (FLOAT_TYPES, family_of, is_missing, money_mean,
                                         numeric_columns, pct, string_columns, text_to_double)
from storelens.functions.quantiles import quantile_table


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n): how often each non-null stored value occurs, values as text.

    Floating NaN counts as missing, so it is left out like NULL.
    """
    cells = []
    for c in columns:
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, FLOAT_TYPES):
            col = F.nanvl(col, F.lit(None).cast("double"))
        cells.append(F.struct(F.lit(c).alias("column_name"), col.cast("string").alias("value")))
    return (df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.column_name", "_c.value")
            .where(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n")))


# Any Unicode white space (no-break space included) at either end of a value.
PADDING_PATTERN = r"(?U)^\s|\s$"


def text_value_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column, from its value counts: non-null values, distinct values, distinct
    lower-cased values, the top frequency, and how many values read as numbers, dates or
    carry padding.

    Each test runs once per distinct value (weighted by its count), not once per row.
    """
    vc = value_counts(df, columns)
    v, n = F.col("value"), F.col("n")
    return vc.groupBy("column_name").agg(
        F.sum(n).alias("nn"), F.count(F.lit(1)).alias("nd"), F.count_distinct(F.lower(v)).alias("nl"),
        F.max(n).alias("top"),
        F.coalesce(F.sum(F.when(text_to_double(v).isNotNull(), n)), F.lit(0)).alias("n_number"),
        F.coalesce(F.sum(F.when(any_probe_date(v).isNotNull(), n)), F.lit(0)).alias("n_date"),
        F.coalesce(F.sum(F.when(v.rlike(PADDING_PATTERN), n)), F.lit(0)).alias("n_padded"))


def _position_col(columns: list[str]):
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name")).cast("int")


def profile_columns(df: DataFrame) -> DataFrame:
    cols = df.columns
    nums = [c for c in numeric_columns(df)]
    n = F.count(F.lit(1))
    aggs = [n.alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(is_missing(df, c)).alias(f"{c}__miss"))
    for c in nums:
        v = F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 money_mean(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        num = c in nums
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
            F.col(f"{c}__miss").alias("missing_count"),
            *[(F.bround(F.col(f"{c}__{s}"), 4) if num else F.lit(None).cast("double")).alias(s)
              for s in ("min", "max", "mean", "std")]))
    per_col = wide.select("__rows", F.inline(F.array(*rows)))
    distinct = value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = per_col.join(F.broadcast(distinct), "column_name", "left")
    return out.select(
        "column_name", _position_col(cols).alias("position"), "dtype", "missing_count",
        pct(F.col("missing_count").cast("double"), F.col("__rows").cast("double"), 2).alias("missing_pct"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        "min", "max", "mean", "std")


ROW_HASH = "__row_hash"


def recurring_rows(df: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose hash (added as ``ROW_HASH``) occurs more than once, or with ``left_anti`` all others.

    Equal rows have equal hashes, so every repeated row is among them, and few others are.
    Counting hashes takes little memory and shuffle, however wide the rows are.
    """
    hashed = df.withColumn(ROW_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    counts = hashed.groupBy(ROW_HASH).agg(F.count(F.lit(1)).alias("_n"))
    return hashed.join(counts.where("_n > 1").select(ROW_HASH), ROW_HASH, how)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with its number of copies (``_n``); NULLs and NaNs compare equal."""
    groups = recurring_rows(df).groupBy(*[F.col(f"`{c}`") for c in df.columns])
    return groups.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def extra_copies(df: DataFrame, n_rows: int | None = None, rows_per_task: int = 500_000) -> DataFrame:
    """One row: how many rows are further copies of another (``duplicate_rows``).

    Only a 128-bit fingerprint of each row is shuffled and counted, however wide the rows are. That two
    different rows share one is as good as impossible. Tables with nested columns are compared whole.
    Larger tables are counted in more tasks, so that none holds many more than ``rows_per_task``
    fingerprints. ``n_rows`` spares the count of the rows where it is known.
    """
    if any(isinstance(f.dataType, (T.ArrayType, T.StructType)) for f in df.schema.fields):
        copies = repeated_rows(df)
    else:
        cells = [F.col(f"`{c}`") for c in df.columns]
        cells += [c.isNull() for c in cells]  # the hash skips NULLs, so their places are hashed too
        tasks = -(-(df.count() if n_rows is None else n_rows) // rows_per_task) or 1
        prints = df.select(F.xxhash64(F.lit(1), *cells).alias("a"), F.xxhash64(F.lit(2), *cells).alias("b"))
        copies = prints.repartition(tasks, "a").groupBy("a", "b").agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def missing_in_row(df: DataFrame):
    """Number of missing cells of the current row."""
    return sum((is_missing(df, c).cast("long") for c in df.columns), F.lit(0).cast("long"))


def missing_cells_expr(df: DataFrame):
    return F.coalesce(F.sum(missing_in_row(df)), F.lit(0)).cast("long")


def profile_overview(df: DataFrame) -> DataFrame:
    """Shape, missing cells, completeness, duplicates and type families."""
    fams = [family_of(f.dataType) for f in df.schema.fields]
    numeric = sum(1 for f in fams if f in ("numeric", "boolean"))
    datetime = sum(1 for f in fams if f == "datetime")
    categorical = len(fams) - numeric - datetime
    text = string_columns(df)
    row_bytes = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in text),
                    F.lit(0)).cast("long")
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), missing_cells_expr(df).alias("missing_cells"),
                   F.coalesce(F.sum(row_bytes), F.lit(0)).cast("long").alias("text_bytes")).crossJoin(extra_copies(df))
    ncols = len(df.columns)
    cells = F.col("n_rows").cast("double") * ncols
    return stats.select(
        "n_rows", F.lit(ncols).cast("int").alias("n_columns"), "missing_cells",
        F.when(cells == 0, F.lit(100.0)).otherwise(
            F.bround((F.lit(1.0) - F.col("missing_cells") / cells) * 100.0, 2)).alias("completeness_pct"),
        "duplicate_rows", F.lit(numeric).cast("int").alias("numeric_columns"),
        F.lit(categorical).cast("int").alias("categorical_columns"),
        F.lit(datetime).cast("int").alias("datetime_columns"), "text_bytes")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of every numeric column.

    The basic statistics ride along in the quantile helper's first pass, so the whole
    description costs two passes over the values.
    """
    nums = numeric_columns(df)
    v = F.col("value")
    extra = {"count": F.count(v), "mean": money_mean(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
    q = quantile_table(df, nums, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], extra=extra)
    return q.select("column_name", F.col("count").cast("long").alias("count"), "mean", "std", "min",
                    "q25", "q50", "q75", "max")


def top_values(df: DataFrame, n_columns: int = 10, top: int = 5) -> DataFrame:
    text = string_columns(df)[:n_columns]
    vc = value_counts(df, text)
    # A row-number filter lets Spark keep only the best ``top`` per column before the shuffle.
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    distinct = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return ranked.join(F.broadcast(distinct), "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", F.col("n").alias("count"),
        F.col("n_distinct").cast("long"))


def histograms(df: DataFrame, bins: int = 25) -> DataFrame:
    from storelens.functions.quantiles import long_numeric

    nums = numeric_columns(df)
    long = long_numeric(df, nums)
    bounds = long.groupBy("column_name").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    width = (F.col("vmax") - F.col("vmin")) / bins
    # Bounds are one row per numeric column: a bounded broadcast.
    b = F.broadcast(bounds.withColumn("w", width))
    binned = long.join(b, "column_name").select(
        "column_name",
        F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.lit(bins), F.floor((F.col("value") - F.col("vmin")) / F.col("w")).cast("int") + 1)
        ).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.withColumn("w", width).select(
        "column_name", "vmin", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("vmin") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("vmin") + F.col("bin") * F.col("w")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def missing_matrix(df: DataFrame, key: str = "row_id") -> DataFrame:
    flags = F.array(*[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    missing = F.filter(flags, lambda x: x.isNotNull())
    return df.select(F.col(key), F.size(missing).cast("int").alias("n_missing"),
                     missing.alias("missing_columns"))


IMPORTANT_COLUMNS = {"Sales", "Profit", "Revenue", "Quantity", "Discount", "Order ID", "Customer ID",
                     "Region", "Category", "Sub-Category", "Product Name", "Order Date", "Ship Date",
                     "shipping_delay_days"}


def schema_digest(df: DataFrame, max_columns: int = 20, samples: int = 3, cut: int = 20) -> DataFrame:
    """Compact description of up to ``max_columns`` columns, retail columns first."""
    named = df.toDF(*conform_names(df.columns))
    cols = named.columns
    shown = ([c for c in cols if c in IMPORTANT_COLUMNS] + [c for c in cols if c not in IMPORTANT_COLUMNS])
    shown = shown[:max_columns]
    nums = [c for c in shown if c in numeric_columns(named)]
    others = [c for c in shown if c not in nums]
    spark = df.sparkSession
    parts = []
    if nums:
        wide = named.agg(*[F.min(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))).alias(f"{i}_min")
                           for i, c in enumerate(nums)],
                         *[F.max(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))).alias(f"{i}_max")
                           for i, c in enumerate(nums)])
        parts.append(wide.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.bround(F.col(f"{i}_min"), 1).alias("min"),
            F.bround(F.col(f"{i}_max"), 1).alias("max"),
            F.array().cast("array<string>").alias("samples")) for i, c in enumerate(nums)]))))
    if others:
        vc = value_counts(named, others)
        w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), "value")
        top = vc.withColumn("r", F.row_number().over(w)).where(F.col("r") <= samples)
        agg = top.groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("r", F.substring(
            "value", 1, cut).alias("v")))).alias("s"))
        names = spark.createDataFrame([(c,) for c in others], "column_name string")
        parts.append(names.join(agg, "column_name", "left").select(
            "column_name", F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max"),
            F.coalesce(F.transform("s", lambda x: x["v"]), F.array().cast("array<string>")).alias("samples")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    types = {c: named.schema[c].dataType.simpleString() for c in shown}
    dtype = F.create_map(*[x for c in shown for x in (F.lit(c), F.lit(types[c]))])
    return out.select(_position_col(shown).alias("position"), "column_name",
                      dtype[F.col("column_name")].alias("dtype"), "min", "max", "samples")


def infer_column_types(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Type family of each column; date-named text columns become datetime when most rows parse."""
    fams = {f.name: family_of(f.dataType) for f in df.schema.fields}
    has_datetime = any(v == "datetime" for v in fams.values())
    text = [c for c in df.columns if isinstance(df.schema[c].dataType, T.StringType)]
    rates = {}
    n_rows = df.count() if text else 0
    if text:
        for r in text_value_stats(df, text).collect():
            rates[r["column_name"]] = r["n_date"] / n_rows if n_rows else None
    rows = []
    for c in df.columns:
        if c in text:
            rate = rates.get(c, 0.0 if n_rows else None)
            named = any(k in c.lower() for k in ("date", "time", "year", "month"))
            family = "datetime" if (not has_datetime and named and rate is not None and rate > threshold) \
                else "categorical"
            rows.append((c, family, rate))
        else:
            rows.append((c, fams[c], None))
    return df.sparkSession.createDataFrame(rows, "column_name string, family string, parse_rate double")
