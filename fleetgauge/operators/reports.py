"""Fleet-wide reports on classified sessions."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    format_string,
    inline,
    lit,
    month,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from fleetgauge.config import RISK_CLASSES, Weights
from fleetgauge.functions.clock import format_month, truncate_to_month
from fleetgauge.functions.statistics import fraction_of_group
from fleetgauge.functions.text import format_decimal
from fleetgauge.operators.panels import CARD_COLUMNS, fleet_kpis, build_kpi_aggregates
from fleetgauge.operators.scoring import (
    RISK_SORT_COLUMNS,
    compute_penalties,
    build_threshold_aggregates,
)
from fleetgauge.schemas import RATIO_COLUMNS

SECTION_TITLES = {
    "kpi": "Fleet",
    "risk": "Sessions per risk class",
    "threshold": "Highest score in each class",
    "worst": "Least reliable sessions",
}


def build_fleet_summary(
    classified: DataFrame, fleet: Sequence[str] = (), num_worst: int = 10
) -> DataFrame:
    """Build each fleet's report lines: KPIs, class sizes, thresholds and the worst sessions."""
    sections = array(
        *(
            struct(lit(name).alias("section"), col(name).alias("lines"))
            for name in SECTION_TITLES
        )
    )
    return (
        _build_sections(classified, fleet, num_worst)
        .select(*fleet, inline(sections))
        .select(*fleet, "section", posexplode("lines").alias("index", "line"))
        .select(
            *fleet,
            "section",
            (col("index") + 1).cast("bigint").alias("line_no"),
            "line.item",
            "line.item_value",
            "line.shown",
            "line.detail",
        )
    )


def build_kpi_lines(metrics: DataFrame) -> DataFrame:
    """Return the five KPIs as numeric values and formatted text, even if the input is empty."""
    lines = array(*_build_kpi_line_exprs(), _line("worst_score", col("worst_score"), 2))
    exploded = fleet_kpis(metrics).select(posexplode(lines).alias("index", "line"))
    item_no = (col("index") + 1).cast("bigint").alias("item_no")
    return exploded.select(item_no, "line.item", "line.item_value", "line.shown")


def format_summary_text(summary: DataFrame, fleet: Sequence[str] = ()) -> DataFrame:
    """Join each fleet's few ``build_fleet_summary`` lines into one printable ``report`` string."""
    titles = create_map(
        *(lit(text) for pair in SECTION_TITLES.items() for text in pair)
    )
    heading = when(col("line_no") == 1, concat(titles[col("section")], lit("\n")))
    text = concat_ws("", heading, format_string("  %s: %s", "item", "shown"), "detail")
    section_no = array_position(lit(list(SECTION_TITLES)), col("section"))
    lines = sort_array(collect_list(struct(section_no, "line_no", text.alias("text"))))
    headers = (format_string("== %s ==", column) for column in fleet)
    return summary.groupBy(*fleet).agg(
        concat_ws("\n", *headers, lines["text"]).alias("report")
    )


def penalty_breakdown(classified: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Aggregate each factor's penalty points, before clipping, per risk class and for 'ALL'."""
    penalties = compute_penalties(asdict(weights))
    return (
        classified.withColumns(penalties)
        .unpivot("risk_class", list(penalties), "factor", "points")
        .groupingSets([["risk_class", "factor"], ["factor"]], "risk_class", "factor")
        .agg(
            count_if(col("points") > 0).alias("sessions_hit"),
            F.sum("points").alias("total_points"),
            avg("points").alias("mean_points"),
        )
        .fillna("ALL", "risk_class")
        .withColumn("share", fraction_of_group("total_points", "risk_class"))
    )


def monthly_reliability_trend(classified: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate reliability by flight start month, with a rolling three-month failure rate."""
    month_no = year("month") * 12 + month("month")
    window_3m = (
        Window.partitionBy(col("month").isNull()).orderBy(month_no).rangeBetween(-2, 0)
    )
    rolling_rate = F.sum("failures").over(window_3m) / F.sum("sessions").over(window_3m)
    return (
        classified.join(register, "session_id", "left")
        .groupBy(truncate_to_month("started_at").alias("month"))
        .agg(
            *build_kpi_aggregates(),
            count_if(col("risk_class") == "HIGH").alias("high_risk"),
            avg("reliability_score").alias("mean_score"),
        )
        .select(
            coalesce(format_month("month"), lit("unknown")).alias("flight_month"),
            "sessions",
            "failures",
            "high_risk",
            "failure_rate",
            "mttf_s",
            "mean_score",
            when(col("month").isNotNull(), rolling_rate).alias("failure_rate_3m"),
        )
    )


def _build_sections(
    classified: DataFrame, fleet: Sequence[str], num_worst: int
) -> DataFrame:
    """Return one row per fleet with a small array of lines per section, using one aggregation."""
    if fleet:
        rank = row_number().over(Window.partitionBy(*fleet).orderBy(*RISK_SORT_COLUMNS))
        worst_sessions = classified.withColumn("place", rank).filter(
            col("place") <= num_worst
        )
    else:
        worst_sessions = classified.orderBy(*RISK_SORT_COLUMNS).limit(num_worst)
    card = struct(struct(*RISK_SORT_COLUMNS).alias("order"), *CARD_COLUMNS).alias(
        "card"
    )
    with_cards = classified.unionByName(
        worst_sessions.select(*fleet, card), allowMissingColumns=True
    )
    class_sizes = (
        struct(
            (-count_if(col("risk_class") == name)).alias("order"),
            lit(name).alias("name"),
        )
        for name in RISK_CLASSES
    )
    totals = with_cards.groupBy(*fleet).agg(
        *build_kpi_aggregates(),
        *(
            aggregate.alias(name)
            for name, aggregate in build_threshold_aggregates().items()
        ),
        sort_array(array(*class_sizes)).alias("classes"),
        sort_array(collect_list("card")).alias("cards"),
    )
    threshold_lines = array(
        _line("HIGH", col("risk_threshold_high"), 3),
        _line("MEDIUM", col("risk_threshold_medium"), 3),
    )
    class_lines = transform(
        "classes", lambda entry: _line(entry["name"], -entry["order"], 0)
    )
    return totals.select(
        *fleet,
        array(*_build_kpi_line_exprs()).alias("kpi"),
        F.filter(class_lines, lambda line: line["item_value"] > 0).alias("risk"),
        when(col("sessions") > 0, threshold_lines).alias("threshold"),
        transform("cards", _build_session_line).alias("worst"),
    )


def _build_kpi_line_exprs() -> list[Column]:
    rate = col("failure_rate")
    return [
        _line("sessions", col("sessions"), 0),
        _line("failures", col("failures"), 0),
        _line("failure_rate", rate, 2).withField(
            "shown", format_decimal(rate * 100, 2, "%")
        ),
        _line("mttf_s", col("mttf_s"), 1, " s"),
    ]


def _line(item: str | Column, value: Column, decimals: int, unit: str = "") -> Column:
    return struct(
        lit(item).alias("item"),
        value.cast("double").alias("item_value"),
        format_decimal(value, decimals, unit).alias("shown"),
        lit("").alias("detail"),
    )


def _build_session_line(card: Column) -> Column:
    detail = format_string(
        "  %s  had_fail=%d  fail_reason='%s'  first_failure=%s"
        + "".join(f"  {ratio}=%s" for ratio in RATIO_COLUMNS),
        card["risk_class"],
        card["had_fail"],
        card["fail_reason"],
        format_decimal(card["time_to_first_fail_s"], 0, " s"),
        *(format_decimal(card[ratio], 4) for ratio in RATIO_COLUMNS),
    )
    return _line(card["session_id"], card["reliability_score"], 2).withField(
        "detail", detail
    )
