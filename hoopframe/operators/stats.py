"""Feature statistics: moments, standardization, Gram products, correlations,
missing-value audits. Each is a single aggregation pass over the table; only
a handful of scalars (means and deviations) ever reach the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql import types as T


def _unpivot_rows(one_row: DataFrame, names: Sequence[str], fields: Sequence[str],
                  name_col: str) -> DataFrame:
    """Turn a one-row table of ``{field}__{i}`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"{f}__{i}").alias(f) for f in fields])
               for i, n in enumerate(names)]
    return one_row.select(F.inline(F.array(*structs)))


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean and population standard deviation.

    One aggregation pass; a constant column has deviation 0, an all-null
    column null mean and deviation.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"N__{i}"), F.avg(x).alias(f"MEAN__{i}"),
                 F.stddev_pop(x).alias(f"STD__{i}")]
    return _unpivot_rows(df.agg(*aggs), cols, ["N", "MEAN", "STD"], "FEATURE")


def moments_of(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, fetched as scalars."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_zscore(df: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (x - mean) / std with given moments; null x or std 0 gives null."""
    out = {}
    for c, (m, s) in moments.items():
        if m is None or s is None or s == 0:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)


def zscore(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardize columns by the table's own mean and population deviation."""
    return apply_zscore(df, moments_of(df, cols))


def _pair_names(cols: Sequence[str]) -> tuple[list[str], list[str]]:
    a = [c for c in cols for _ in cols]
    b = [c for _ in cols for c in cols]
    return a, b


def feature_gram(df: DataFrame, cols: Sequence[str], divisor: float | None = None,
                 fill_null: float = 0.0) -> DataFrame:
    """Long table of sum(x_a * x_b) / divisor over all rows, for every ordered pair.

    Each task multiplies its own rows (XᵀX of one partition, in NumPy) and
    emits one small partial matrix; a grouped sum over the pairs combines the
    partials, so only (columns²) values per task cross the shuffle. The
    divisor defaults to the number of columns.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    divisor = float(len(cols) if divisor is None else divisor)
    names_a, names_b = _pair_names(cols)
    k = len(cols)

    def partial(batches):
        acc = np.zeros((k, k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            x = np.where(np.isnan(x), fill_null, x)
            acc += x.T @ x
        yield pd.DataFrame({"COL_A": names_a, "COL_B": names_b, "S": acc.reshape(-1)})

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(
        partial, "COL_A string, COL_B string, S double")
    return parts.groupBy("COL_A", "COL_B").agg((F.sum("S") / F.lit(divisor)).alias("VALUE"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, with pairwise deletion.

    For a pair, only rows where both values are present count: N is their
    number and R their Pearson correlation, null when N < 2 or either value
    is constant over those rows. The input is read once: each task centres
    its rows on its own first batch's column means and reduces them in NumPy
    to per-pair counts, means, centred co-moments, minima and maxima. The
    task partials (tasks x pairs rows) are merged exactly with the pooled
    formula for co-moments: a window over each pair gives the pooled means,
    and a grouped sum on the same keys adds each task's co-moment and its
    mean-offset term, so the merge needs one small shuffle.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    k = len(cols)
    names_a, names_b = _pair_names(cols)

    def partial(batches):
        n = np.zeros((k, k))
        sa = np.zeros((k, k))
        saa = np.zeros((k, k))
        sab = np.zeros((k, k))
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        shift = None
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            if shift is None:
                present = ~np.isnan(x)
                counts = present.sum(axis=0)
                sums = np.where(present, x, 0.0).sum(axis=0)
                shift = np.where(counts > 0, sums / np.maximum(counts, 1), 0.0)
            raw, x = x, x - shift
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m          # sum of a over rows where b is present
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
            for i in range(k):
                both = (m[:, i:i + 1] > 0) & (m > 0)
                xi = raw[:, i:i + 1]
                lo[i] = np.minimum(lo[i], np.where(both, xi, np.inf).min(axis=0, initial=np.inf))
                hi[i] = np.maximum(hi[i], np.where(both, xi, -np.inf).max(axis=0, initial=-np.inf))
        if shift is None:
            return
        sb = sa.T
        safe = np.maximum(n, 1.0)
        col_shift = np.broadcast_to(shift[:, None], (k, k))
        yield pd.DataFrame({
            "COL_A": names_a, "COL_B": names_b, "n": n.reshape(-1),
            "ma": (col_shift + sa / safe).reshape(-1),
            "mb": (col_shift.T + sb / safe).reshape(-1),
            "m2a": (saa - sa * sa / safe).reshape(-1),
            "m2b": (saa.T - sb * sb / safe).reshape(-1),
            "cab": (sab - sa * sb / safe).reshape(-1),
            "loa": lo.reshape(-1), "hia": hi.reshape(-1),
            "lob": lo.T.reshape(-1), "hib": hi.T.reshape(-1)})

    schema = ("COL_A string, COL_B string, n double, ma double, mb double, m2a double, "
              "m2b double, cab double, loa double, hia double, lob double, hib double")
    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(partial, schema)
    pair = Window.partitionBy("COL_A", "COL_B")
    n = F.col("n")
    pooled = (parts
              .withColumn("_N", F.sum(n).over(pair))
              .withColumn("_MA", F.try_divide(F.sum(n * F.col("ma")).over(pair), F.col("_N")))
              .withColumn("_MB", F.try_divide(F.sum(n * F.col("mb")).over(pair), F.col("_N"))))
    da = F.col("ma") - F.col("_MA")
    db = F.col("mb") - F.col("_MB")
    g = pooled.groupBy("COL_A", "COL_B").agg(
        F.sum(n).alias("n"),
        F.sum(F.col("m2a") + n * da * da).alias("sxx"),
        F.sum(F.col("m2b") + n * db * db).alias("syy"),
        F.sum(F.col("cab") + n * da * db).alias("sxy"),
        F.min("loa").alias("loa"), F.max("hia").alias("hia"),
        F.min("lob").alias("lob"), F.max("hib").alias("hib"))
    n = F.col("n")
    varies = (F.col("hia") > F.col("loa")) & (F.col("hib") > F.col("lob"))
    r = F.when((n >= 2) & varies,
               F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    return g.select("COL_A", "COL_B", n.cast("long").alias("N"), r.alias("R"),
                    F.abs(r).alias("ABS_R"))


def null_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row count and cells that are null or a floating NaN."""
    aggs = [F.count(F.lit(1)).alias("ROWS")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"MISSING__{i}"))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(table_name).alias("TABLE_NAME"), F.lit(f.name).alias("COLUMN_NAME"),
                        F.col("ROWS"), F.col(f"MISSING__{i}").alias("MISSING"),
                        (F.col(f"MISSING__{i}") > 0).alias("ANY_MISSING"))
               for i, f in enumerate(df.schema.fields)]
    return row.select(F.inline(F.array(*structs)))
