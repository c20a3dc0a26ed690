"""The branch register: the latest valid filing of every branch, its history and analytics.

A branch is keyed by (institution_name exactly as written, branch_number). The
register keeps, per key, the valid line-rule record with the latest arrival
(ties to the larger line_id). It is one partially aggregated ``max_by`` per key,
so a branch filed millions of times is reduced inside each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.branch_rules import parse_lines
from ledgerflow.operators.ordered import previous_in_key
from ledgerflow.schema import BRANCH_FIELDS, DEPOSIT_COLS, YEARS

KEY = ("institution_name", "branch_number")
_REC = [c for c in BRANCH_FIELDS] + ["line_id", "arrived_at"]


def valid_filings(lines: DataFrame, *keep: str) -> DataFrame:
    """Valid line-rule records with their line_id, arrived_at and the ``keep`` columns of ``lines``."""
    parsed = parse_lines(lines.select("line_id", "arrived_at", *keep, "value"), "value")
    return parsed.filter(F.col("is_valid")).select(*_REC, *keep)


def latest_filings(filings: DataFrame, as_of=None, columns: Sequence[str] = _REC, by: Sequence[str] = KEY) -> DataFrame:
    """One row per branch key: ``columns`` of its latest filing (by arrived_at, then line_id) and ``filings``.

    ``as_of`` (a timestamp or timestamp string) keeps only filings that had
    arrived by then; ``None`` uses every filing. Only the key and ``columns`` are
    shuffled, so name no more than a report reads. ``by`` makes the key finer.
    """
    if as_of is not None:
        filings = filings.filter(F.col("arrived_at") <= F.lit(as_of).cast("timestamp"))
    rest = [c for c in columns if c not in by]
    latest = filings.groupBy(*by).agg(
        F.max_by(F.struct(*rest), F.struct("arrived_at", "line_id")).alias("_lf_rec"),
        F.count(F.lit(1)).alias("filings"),
    )
    order = [*(c for c in by if c not in columns), *columns]
    return latest.select(*[F.col(c) if c in by else F.col(f"_lf_rec.{c}") for c in order], "filings")


def merge_files(by_file: DataFrame) -> DataFrame:
    """The register from the latest filing and the number of filings of each branch in each delivered file."""
    rest = F.struct(*[c for c in _REC if c not in KEY])
    merged = by_file.groupBy(*KEY).agg(
        F.max_by(rest, F.struct("arrived_at", "line_id")).alias("_lf_rec"), F.sum("filings").alias("filings")
    )
    return merged.select(*[F.col(c) if c in KEY else F.col(f"_lf_rec.{c}") for c in _REC], "filings")


def without_file(by_file: DataFrame, source_file: str) -> DataFrame:
    """What happens to the branches that hold a filing of ``source_file`` when that file is withdrawn.

    ``by_file`` is as for :func:`merge_files`. One row per such branch: its key, withdrawn_line_id (the line
    that it held), action ('restored' to its latest filing in another file, else 'removed'), and line_id,
    arrived_at and deposits of the line that it then holds.
    """
    touched = by_file.where(F.col("source_file") == source_file).select(*KEY)
    rows = by_file.join(touched, [*KEY], "left_semi")
    order, kept = F.struct("arrived_at", "line_id"), F.col("source_file") != source_file
    rest = F.struct("line_id", "arrived_at", *DEPOSIT_COLS)
    both = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("source_file", "line_id"), order).alias("held"),
        F.max_by(F.when(kept, rest), F.when(kept, order)).alias("next"),
    )
    return both.where(F.col("held.source_file") == source_file).select(
        *KEY,
        F.col("held.line_id").alias("withdrawn_line_id"),
        F.when(F.col("next").isNull(), "removed").otherwise("restored").alias("action"),
        "next.*",
    )


def change_history(filings: DataFrame, bucket: str = "hour") -> DataFrame:
    """Versions of each branch's deposits with validity intervals.

    A filing opens a version when its seven deposits differ from the previous
    filing of the same key (ordered by arrived_at, then line_id); the first
    filing always does. ``valid_to`` is the next version's ``valid_from``.
    ``bucket`` (a ``date_trunc`` unit) sizes the time buckets that keep a
    heavily filed branch parallel.
    """
    slot = F.date_trunc(bucket, "arrived_at")
    base = filings.select(*KEY, "arrived_at", "line_id", *DEPOSIT_COLS)
    with_prev = previous_in_key(base, KEY, ("arrived_at", "line_id"), DEPOSIT_COLS, slot, out="_lf_prev")
    this = F.struct(*[F.col(c) for c in DEPOSIT_COLS])
    opens = with_prev.filter(F.col("_lf_prev").isNull() | (F.col("_lf_prev") != this)).drop("_lf_prev")
    versions = previous_in_key(
        opens, KEY, ("arrived_at", "line_id"), ("arrived_at",), slot, out="_lf_next", reverse=True
    )
    return versions.select(
        *KEY,
        F.col("arrived_at").alias("valid_from"),
        F.col("_lf_next.arrived_at").alias("valid_to"),
        *DEPOSIT_COLS,
    )


def _stacked_years(register: DataFrame, *keep: str) -> DataFrame:
    pairs = ", ".join(f"{y}, deposits{y}" for y in YEARS)
    return register.select(*keep, F.expr(f"stack({len(YEARS)}, {pairs}) AS (year, deposits)"))


def city_deposit_growth(register: DataFrame) -> DataFrame:
    """Branches, 2010 and 2016 totals, change, growth and compound annual growth per city."""
    agg = register.groupBy("city").agg(
        F.count(F.lit(1)).alias("branches"),
        F.sum("deposits2010").cast("bigint").alias("total2010"),
        F.sum("deposits2016").cast("bigint").alias("total2016"),
    )
    ratio = F.col("total2016").cast("double") / F.col("total2010").cast("double")
    return agg.select(
        "city",
        "branches",
        "total2010",
        "total2016",
        (F.col("total2016") - F.col("total2010")).alias("change"),
        F.when(F.col("total2010") != 0, ratio - 1).alias("growth"),
        F.when((F.col("total2010") > 0) & (F.col("total2016") >= 0), F.pow(ratio, 1.0 / 6) - 1).alias("cagr"),
    )


def city_totals_2016(register: DataFrame, *keys: str) -> DataFrame:
    return register.groupBy(*keys).agg(F.sum("deposits2016").cast("bigint").alias("deposits2016"))


def top_cities_2016(register: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the largest 2016 totals, ties by city; rank 1..k.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k merged on one
    task, so only k rows per partition leave the executors.
    """
    top = city_totals_2016(register, "city").orderBy(F.desc("deposits2016"), F.asc("city")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("deposits2016"), F.asc("city")))
    return top.select(rank.cast("int").alias("rank"), "city", "deposits2016")


def city_rank_within_state(register: DataFrame) -> DataFrame:
    """Rank of each city within its state by 2016 deposits; ties share a rank."""
    per_city = city_totals_2016(register, "state", "city")
    w = Window.partitionBy("state").orderBy(F.desc("deposits2016"))
    return per_city.select("state", "city", "deposits2016", F.rank().over(w).cast("int").alias("rank"))


def branch_share_of_city(register: DataFrame) -> DataFrame:
    """Each branch's share of its city's 2016 deposits.

    City totals are a small aggregate joined back on city, which adaptive
    execution broadcasts; a window per city would put a hot city in one task.
    """
    city_total = register.groupBy("city").agg(F.sum("deposits2016").cast("bigint").alias("city_total"))
    joined = register.select(*KEY, "city", "deposits2016").join(city_total, "city")
    return joined.select(
        *KEY,
        "city",
        "deposits2016",
        "city_total",
        F.when(F.col("city_total") != 0, F.col("deposits2016") / F.col("city_total")).alias("share"),
    )


def institution_summary(register: DataFrame) -> DataFrame:
    """Branches, main offices, cities served, oldest branch and 2016 deposits per institution."""
    main = F.col("is_main_office")
    return register.groupBy("institution_name").agg(
        F.count(F.lit(1)).alias("branches"),
        F.count(F.when(main, 1)).alias("main_offices"),
        F.count_distinct("city").alias("cities"),
        F.min("established_date").alias("first_established"),
        F.sum("deposits2016").cast("bigint").alias("deposits2016"),
        F.coalesce(F.sum(F.when(main, F.col("deposits2016"))), F.lit(0)).cast("bigint").alias("main_office_deposits2016"),
    )


def branch_age_decades(register: DataFrame) -> DataFrame:
    """Branches and 2016 deposits by decade of establishment."""
    decade = (F.floor(F.year("established_date") / 10) * 10).cast("int")
    return register.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("branches"),
        F.sum("deposits2016").cast("bigint").alias("deposits2016"),
        F.avg("deposits2016").alias("avg_deposits2016"),
    )


def dormant_branches(register: DataFrame) -> DataFrame:
    """Branches whose latest filing reports zero deposits in all seven years."""
    all_zero = F.lit(True)
    for c in DEPOSIT_COLS:
        all_zero = all_zero & (F.col(c) == 0)
    return register.filter(all_zero).select(*KEY, "city", "state", "established_date", "line_id")


def deposit_drop_alerts(register: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Branch-years whose deposits fell below ``threshold`` times the previous year's."""
    pairs = ", ".join(f"{y}, deposits{y - 1}, deposits{y}" for y in YEARS[1:])
    years = register.select(*KEY, F.expr(f"stack({len(YEARS) - 1}, {pairs}) AS (year, prev, curr)"))
    alerts = years.filter((F.col("prev") > 0) & (F.col("curr") < F.col("prev") * F.lit(threshold)))
    return alerts.select(
        *KEY,
        F.col("year").cast("int").alias("year"),
        F.col("prev").cast("bigint").alias("prev"),
        F.col("curr").cast("bigint").alias("curr"),
        (1 - F.col("curr") / F.col("prev")).alias("drop"),
    )


def geo_grid_totals(register: DataFrame) -> DataFrame:
    """Branches and 2016 deposits per one-degree cell; rows at (0, 0) are left out."""
    located = register.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return located.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("branches"), F.sum("deposits2016").cast("bigint").alias("deposits2016"))


def bad_coordinates(register: DataFrame) -> DataFrame:
    """Branches whose coordinates are missing, swapped or outside the covered country."""
    lat, lon = F.col("latitude"), F.col("longitude")
    issue = (
        F.when((lat == 0) | (lon == 0), F.lit("missing"))
        .when(lat.between(-180, -60) & lon.between(18, 72), F.lit("swapped"))
        .when(~lat.between(18, 72) | ~lon.between(-180, -60), F.lit("out_of_range"))
    )
    return register.select(*KEY, "latitude", "longitude", issue.alias("issue")).filter(F.col("issue").isNotNull())


def network_yearly_totals(register: DataFrame) -> DataFrame:
    """Whole-network deposits per year, branches reporting, and year-over-year change.

    The per-year aggregate has seven rows, so the final ordered window runs on
    seven rows only.
    """
    per_year = (
        _stacked_years(register)
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(
            F.sum("deposits").cast("bigint").alias("deposits"),
            F.count(F.when(F.col("deposits") != 0, 1)).alias("branches_reporting"),
        )
    )
    prev = F.lag("deposits").over(Window.orderBy("year"))
    return per_year.select(
        "year",
        "deposits",
        "branches_reporting",
        F.when(prev != 0, F.col("deposits") / prev - 1).alias("yoy"),
    )


def zip_code_issues(register: DataFrame) -> DataFrame:
    """Register rows per state and zip code form (five, zip4, short, blank, other)."""
    z = F.col("zip_code")
    form = (
        F.when(z.rlike(r"^[0-9]{5}$"), F.lit("five"))
        .when(z.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.lit("zip4"))
        .when(z.rlike(r"^[0-9]{1,4}$"), F.lit("short"))
        .when(z == "", F.lit("blank"))
        .otherwise(F.lit("other"))
    )
    return register.groupBy("state", form.alias("form")).agg(F.count(F.lit(1)).alias("branches"))


def city_deposit_trend_forecast(register: DataFrame) -> DataFrame:
    """Least-squares line through each city's yearly totals, 2017 forecast and fit quality.

    The fit uses x = year - 2013, so the intercept is the mean and the slope is
    sum(x * t) / 28; everything is column arithmetic on one row per city.
    """
    totals = register.groupBy("city").agg(*[F.sum(c).cast("double").alias(c) for c in DEPOSIT_COLS])
    xs = [y - 2013 for y in YEARS]
    t = [F.col(c) for c in DEPOSIT_COLS]
    mean = sum(t[1:], t[0]) / len(t)
    slope = sum((x * ti for x, ti in zip(xs[1:], t[1:])), xs[0] * t[0]) / sum(x * x for x in xs)
    fitted = totals.select("city", *t, mean.alias("_lf_a"), slope.alias("slope"))
    a, b = F.col("_lf_a"), F.col("slope")
    ss_res = sum(((ti - (a + b * x)) ** 2 for x, ti in zip(xs[1:], t[1:])), (t[0] - (a + b * xs[0])) ** 2)
    ss_tot = sum(((ti - a) ** 2 for ti in t[1:]), (t[0] - a) ** 2)
    all_equal = F.greatest(*t) == F.least(*t)
    return fitted.select(
        "city",
        "slope",
        (a + 4 * b).alias("forecast2017"),
        F.when(~all_equal, 1 - ss_res / ss_tot).alias("r2"),
    )


def branch_deposit_anomalies(register: DataFrame, k: float = 3.0) -> DataFrame:
    """Branches whose 2016 deposits depart from the 2010-2015 least-squares trend by more than k RMSE."""
    xs = [y - 2012.5 for y in YEARS[:-1]]
    d = [F.col(c).cast("double") for c in DEPOSIT_COLS[:-1]]
    a = sum(d[1:], d[0]) / len(d)
    b = sum((x * di for x, di in zip(xs[1:], d[1:])), xs[0] * d[0]) / sum(x * x for x in xs)
    fitted = register.select(*KEY, *DEPOSIT_COLS, a.alias("_lf_a"), b.alias("_lf_b"))
    A, B = F.col("_lf_a"), F.col("_lf_b")
    dd = [F.col(c).cast("double") for c in DEPOSIT_COLS[:-1]]
    sq = sum(((di - (A + B * x)) ** 2 for x, di in zip(xs[1:], dd[1:])), (dd[0] - (A + B * xs[0])) ** 2)
    predicted = A + 3.5 * B
    residual = F.col("deposits2016").cast("double") - predicted
    rmse = F.sqrt(sq / len(xs))
    out = fitted.select(
        *KEY, predicted.alias("predicted2016"), residual.alias("residual"), rmse.alias("fit_rmse")
    )
    anomaly = (F.abs("residual") > k * F.col("fit_rmse")) & (F.abs("residual") > 0)
    return out.withColumn("anomaly", anomaly)


def deposit_quantiles_by_state(register: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of 2016 deposits per state, exact branch count.

    ``percentile_approx`` keeps a mergeable quantile summary per state (partial
    aggregation), with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("deposits2016", [0.5, 0.9, 0.99], accuracy)
    agg = register.groupBy("state").agg(F.count(F.lit(1)).alias("branches"), q.alias("_lf_q"))
    return agg.select(
        "state",
        "branches",
        F.col("_lf_q")[0].cast("bigint").alias("p50"),
        F.col("_lf_q")[1].cast("bigint").alias("p90"),
        F.col("_lf_q")[2].cast("bigint").alias("p99"),
    )
