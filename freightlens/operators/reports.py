"""Summary reports over the stages of a run.

Every report is an aggregation that Spark computes partially per task and
merges once; single-row reports come back as one-row DataFrames. Rates use
``try_divide`` so an empty input gives nulls instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.common import with_row
from freightlens.operators.crosswalk import group_crosswalk


def _pct(n, d):
    return F.try_divide(F.lit(100.0) * n, d)


def profile_extract(extract: DataFrame) -> DataFrame:
    return extract.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(extract.columns)).cast("int").alias("columns"),
        F.min("sent_date").alias("first_sent_date"),
        F.max("sent_date").alias("last_sent_date"),
    )


def cleaning_stats(rows: DataFrame, raw: str = "email_text", clean: str = "email_text_clean") -> DataFrame:
    before = F.avg(F.coalesce(F.length(raw), F.lit(0)))
    after = F.avg(F.coalesce(F.length(clean), F.lit(0)))
    agg = rows.agg(before.alias("mean_length_before"), after.alias("mean_length_after"))
    b, a = F.col("mean_length_before"), F.col("mean_length_after")
    return agg.withColumn(
        "reduction_pct",
        F.when(b.isNull(), F.lit(None).cast("double")).when(b == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (F.lit(1.0) - a / b)),
    )


def crosswalk_stats(flat: DataFrame, lookup: DataFrame) -> DataFrame:
    flat_rows = flat.agg(F.count(F.lit(1)).alias("flat_rows"))
    grouped = group_crosswalk(flat).agg(F.count(F.lit(1)).alias("grouped_rows"))
    keys = lookup.agg(F.count(F.lit(1)).alias("lookup_keys"))
    return with_row(with_row(flat_rows, grouped), keys)


def enrichment_summary(rows: DataFrame) -> DataFrame:
    src = F.col("match_source")
    return rows.agg(
        F.count(F.lit(1)).alias("emails"),
        F.count_if(F.size("ids_subject") > 0).alias("with_subject_ids"),
        F.count_if(F.size("ids_body") > 0).alias("with_body_ids"),
        F.count_if(F.size("identifiers") > 0).alias("with_any_ids"),
        F.count_if(F.col("match_count") > 0).alias("matched"),
        F.count_if(src == "subject").alias("matched_subject"),
        F.count_if(src == "body").alias("matched_body"),
        F.count_if(src == "both").alias("matched_both"),
        F.coalesce(F.sum(F.size("load_numbers")), F.lit(0)).cast("long").alias("load_list_total"),
        F.coalesce(F.sum(F.size("party_codes")), F.lit(0)).cast("long").alias("customer_list_total"),
        F.count_if(F.col("carrier_code").isNotNull()).alias("with_carrier"),
        F.avg(F.size("identifiers")).alias("mean_identifiers"),
        F.avg("match_count").alias("mean_matches"),
    )


def match_rate(rows: DataFrame) -> DataFrame:
    src = F.col("match_source")
    agg = rows.agg(
        F.count(F.lit(1)).alias("emails"),
        F.count_if(F.col("match_count") > 0).alias("matched"),
        F.count_if(src == "subject").alias("_s"),
        F.count_if(src == "body").alias("_b"),
        F.count_if(src == "both").alias("_bb"),
    )
    e = F.col("emails")
    return agg.select(
        "emails",
        "matched",
        (e - F.col("matched")).alias("unmatched"),
        _pct(F.col("matched"), e).alias("match_rate_pct"),
        _pct(e - F.col("matched"), e).alias("unmatched_rate_pct"),
        _pct(F.col("_s"), e).alias("subject_share_pct"),
        _pct(F.col("_b"), e).alias("body_share_pct"),
        _pct(F.col("_bb"), e).alias("both_share_pct"),
        (F.col("_b") + F.col("_bb")).alias("body_involved"),
    )


def match_count_histogram(rows: DataFrame, n: int = 10) -> DataFrame:
    matched = rows.filter(F.col("match_count") > 0)
    freq = matched.groupBy("match_count").agg(F.count(F.lit(1)).alias("emails"))
    smallest = freq.orderBy("match_count").limit(n)
    stats = matched.agg(F.avg("match_count").alias("mean_count"), F.max("match_count").cast("int").alias("max_count"))
    return with_row(smallest, stats).select("match_count", "emails", "mean_count", "max_count")


def propagation_gain(linked: DataFrame) -> DataFrame:
    before = F.count_if(F.size("party_codes") > 0)
    after = F.count_if(F.coalesce(F.size("party_codes_final"), F.lit(0)) > 0)
    agg = linked.agg(F.count(F.lit(1)).alias("emails"), before.alias("matched_before"), after.alias("matched_after"))
    customers = linked.select(F.explode("party_codes_final").alias("c")).agg(F.count_distinct("c").alias("customers_after"))
    loads = linked.select(F.explode("load_numbers_final").alias("l")).agg(F.count_distinct("l").alias("loads_after"))
    e, b, a = F.col("emails"), F.col("matched_before"), F.col("matched_after")
    out = agg.select(
        "emails",
        "matched_before",
        "matched_after",
        _pct(b, e).alias("rate_before_pct"),
        _pct(a, e).alias("rate_after_pct"),
        (a - b).alias("gained_rows"),
        (_pct(a, e) - _pct(b, e)).alias("gained_points"),
        (e - a).alias("unmatched_after"),
    )
    return with_row(with_row(out, customers), loads)


def message_fanout(extract: DataFrame) -> DataFrame:
    return extract.groupBy("message_id").agg(F.count(F.lit(1)).alias("rows"))


def filter_funnel(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows left, removed and percent removed per stage, in order."""
    counts = None
    for i, (name, df) in enumerate(stages, start=1):
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).cast("int").alias("stage_no"), F.lit(name).alias("stage"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    rows = counts.groupBy().agg(F.sort_array(F.collect_list(F.struct("stage_no", "stage", "rows"))).alias("_s"))
    seq = rows.select(F.posexplode("_s").alias("i", "s"), "_s")
    prev = F.when(F.col("i") == 0, F.lit(None).cast("long")).otherwise(F.element_at("_s", F.col("i"))["rows"])
    out = seq.select(F.col("s.stage_no").alias("stage_no"), F.col("s.stage").alias("stage"), F.col("s.rows").alias("rows"), prev.alias("_prev"))
    removed = F.coalesce(F.col("_prev") - F.col("rows"), F.lit(0)).cast("long")
    pct = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("_prev") - F.col("rows")) / F.col("_prev")
    )
    return out.select("stage_no", "stage", "rows", removed.alias("removed"), pct.alias("removed_pct"))


def unit_funnel(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Units and distinct messages left per stage, and the units removed; rows carry their ``units``."""
    counted = None
    for number, (name, df) in enumerate(stages, start=1):
        left = df.agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.count_distinct("message_id").alias("messages"))
        left = left.select(F.lit(number).alias("stage_no"), F.lit(name).alias("stage"), "units", "messages")
        counted = left if counted is None else counted.unionByName(left)
    # One row per stage.
    before = F.lag("units").over(Window.orderBy("stage_no"))
    out = counted.withColumn("removed", F.coalesce(before - F.col("units"), F.lit(0)))
    share = F.when(before > 0, F.lit(100.0) * F.col("removed") / before).otherwise(F.lit(0.0))
    return out.withColumn("removed_pct", share)


def first_response_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    def counts(df, tag):
        return df.agg(
            F.count(F.lit(1)).alias(f"emails_{tag}"), F.count_distinct("conversation_id").alias(f"threads_{tag}")
        )

    both = with_row(counts(before, "before"), counts(after, "after"))
    return both.select(
        "emails_before",
        "emails_after",
        "threads_before",
        "threads_after",
        _pct(F.col("emails_after"), F.col("emails_before")).alias("email_retention_pct"),
        _pct(F.col("threads_after"), F.col("threads_before")).alias("thread_retention_pct"),
    )


def emails_per_thread(rows: DataFrame, bins: int = 10) -> DataFrame:
    per = rows.filter(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per.agg(
        F.count(F.lit(1)).alias("threads"),
        F.avg("n").alias("mean_rows"),
        F.min("n").alias("min_rows"),
        F.max("n").alias("max_rows"),
        F.count_if(F.col("n") == 1).alias("_one"),
    )
    width = F.col("max_rows") - F.col("min_rows")
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("n") - F.col("min_rows")) * bins / width), F.lit(bins - 1))
    )
    binned = with_row(per, stats.select("min_rows", "max_rows")).select(idx.cast("int").alias("b"))
    hist = binned.groupBy("b").agg(F.count(F.lit(1)).alias("c")).agg(
        F.map_from_entries(F.collect_list(F.struct("b", "c"))).alias("_m")
    )
    filled = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0)).cast("long"))
    t = F.col("threads")
    return with_row(stats, hist).select(
        "threads",
        "mean_rows",
        "min_rows",
        "max_rows",
        _pct(F.col("_one"), t).alias("single_share_pct"),
        _pct(t - F.col("_one"), t).alias("multi_share_pct"),
        F.when(t > 0, filled).otherwise(F.array_repeat(F.lit(0).cast("long"), bins)).alias("histogram"),
        (F.col("_one") == t).alias("all_single"),
    )


def multi_row_threads(linked: DataFrame) -> DataFrame:
    per = linked.filter(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n"))
    multi = per.filter(F.col("n") > 1)
    return multi.agg(F.count(F.lit(1)).alias("threads"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows")).withColumn(
        "mean_rows", F.try_divide(F.col("rows").cast("double"), F.col("threads"))
    )


def distribution_totals(dist: DataFrame) -> DataFrame:
    return dist.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("occurrences"))


def high_concentration(dist: DataFrame, pct: float = 80.0) -> DataFrame:
    top = F.coalesce(F.try_element_at("percentages", F.lit(1)), F.lit(0.0))
    return dist.filter(top >= pct).agg(F.count(F.lit(1)).alias("groups"), F.avg("total").alias("mean_total"))


def candidate_summary(dist: DataFrame, candidates: DataFrame) -> DataFrame:
    groups = dist.agg(F.count(F.lit(1)).alias("groups"))
    cands = candidates.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.avg("total").alias("mean_total"),
        F.avg("top_pct").alias("mean_top_pct"),
        F.avg("confidence_score").alias("mean_score"),
        F.median("unique_addresses").cast("double").alias("median_unique_addresses"),
    )
    both = with_row(cands, groups)
    return both.select(
        "candidates",
        "groups",
        _pct(F.col("candidates"), F.col("groups")).alias("coverage_pct"),
        "mean_total",
        "mean_top_pct",
        "mean_score",
        "median_unique_addresses",
    )
